"""Reusable operators built from DataFrame calls.

* ``versioned``   -- versioned Parquet tables: commits, history, time travel, rollback,
                     copy-on-write updates
* ``attributes``  -- keyed attribute store: upsert, lookup, enrichment, as-of
                     enrichment, validity periods, client enrichment
* ``joins``       -- size-checked lookup join that splits hot keys
* ``dedup``       -- one row per key by an ordering, combined map-side
* ``profile``     -- schema listing, profiles, counts, ranges, previews, top-n
* ``runs``        -- consecutive-day runs on the station-day grain
* ``ranking``     -- global positions and equal-sized groups without a global window
* ``spatial``     -- exact nearest neighbours, links within a distance, components
* ``incremental`` -- resumable appends by arrival time
"""
