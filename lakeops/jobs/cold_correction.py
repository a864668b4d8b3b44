"""Save extreme-cold readings as a versioned table, correct one station-day, and
show the current and the original version.

    spark-submit lakeops/jobs/cold_correction.py --path s3a://bucket/weather.parquet \
        --table s3a://bucket/warehouse/weather/extreme_cold \
        --station AYM00089606 --date 1997-07-27 --delta 10
"""

from __future__ import annotations

from lakeops.jobs.common import LOG, finish, owns_session, parser, session, store_from
from lakeops.operators.versioned import VersionedTable
from lakeops.plans.tables import as_text_rows, correct_extreme_cold
from lakeops.plans.weather import EXTREME_COLD_LIMIT
from lakeops.sources.parquet import read_parquet


def main(argv=None) -> None:
    p = parser(__doc__.splitlines()[0])
    p.add_argument("--path", required=True)
    p.add_argument("--table", required=True, help="location of the versioned table")
    p.add_argument("--station", required=True)
    p.add_argument("--date", required=True)
    p.add_argument("--delta", type=int, default=10)
    p.add_argument("--limit", type=int, default=EXTREME_COLD_LIMIT)
    p.add_argument("--show", type=int, default=20, help="rows to log of each version")
    args = p.parse_args(argv)
    owned = owns_session()
    spark = session("cold_correction")
    store = store_from(args)
    readings = read_parquet(spark, args.path, store=store)
    table = VersionedTable(spark, args.table, store.options() if store else None)
    current, original = correct_extreme_cold(readings, table, args.station, args.date, args.delta, args.limit)
    for name, version in (("corrected", current), ("original", original)):
        LOG.info("%s version: %d rows, such as", name, version.count())
        for row in as_text_rows(version).limit(args.show).collect():
            LOG.info(row)
    finish(spark, owned)


if __name__ == "__main__":
    main()
