"""Add country and segment from the attribute store to every event and commit the
result as the new version of the output table (a rerun commits the same rows).

    spark-submit lakeops/jobs/enrich_events.py --events s3a://bucket/app_events.parquet \
        --store s3a://bucket/profiles.parquet --output s3a://bucket/enriched
"""

from __future__ import annotations

from lakeops.jobs.common import LOG, finish, owns_session, parser, session, store_from
from lakeops.operators.versioned import VersionedTable
from lakeops.plans.events import enrich_events
from lakeops.sources.parquet import read_parquet


def main(argv=None) -> None:
    p = parser(__doc__.splitlines()[0])
    p.add_argument("--events", required=True)
    p.add_argument("--store", required=True, help="attribute store table (key, attrs)")
    p.add_argument("--output", required=True, help="versioned output table location")
    args = p.parse_args(argv)
    owned = owns_session()
    spark = session("enrich_events")
    store = store_from(args)
    profiles = read_parquet(spark, args.store, store=store)
    events = read_parquet(spark, args.events, store=store)
    output = VersionedTable(spark, args.output, store.options() if store is not None else None)
    snapshot = output.create_or_replace(enrich_events(events, profiles))
    LOG.info("Enriched events committed to %s as version %s", args.output, snapshot)
    finish(spark, owned)


if __name__ == "__main__":
    main()
