"""Count readings with precipitation for one station on listed dates.

    spark-submit lakeops/jobs/rain_days.py --path s3a://bucket/weather.parquet \
        --station ASM00094998 --dates 2022-07-30 2022-07-31 2022-08-01 2022-08-02
"""

from __future__ import annotations

from lakeops.jobs.common import LOG, finish, owns_session, parser, session, store_from
from lakeops.plans.weather import rain_days, station_readings
from lakeops.sources.parquet import fetch_rows, read_parquet


def main(argv=None) -> None:
    p = parser(__doc__.splitlines()[0])
    p.add_argument("--path", required=True)
    p.add_argument("--station", required=True)
    p.add_argument("--dates", nargs="+", required=True)
    args = p.parse_args(argv)
    owned = owns_session()
    spark = session("rain_days")
    df = read_parquet(spark, args.path, store=store_from(args))
    LOG.info("Input data:")
    for row in station_readings(df, args.station, args.dates).limit(10).collect():
        LOG.info(row)
    (result,) = fetch_rows(rain_days(df, args.station, args.dates), 1)
    LOG.info("Rain days: %s", result["rain_days"])
    finish(spark, owned)


if __name__ == "__main__":
    main()
