"""Profile a weather dataset: columns, schema field by field, row count, date range
and one sample row.

    spark-submit lakeops/jobs/dataset_profile.py --path s3a://bucket/weather.parquet \
        --endpoint http://store:9000
"""

from __future__ import annotations

from lakeops.jobs.common import LOG, finish, owns_session, parser, session, store_from
from lakeops.operators.profile import describe_schema
from lakeops.plans.weather import profile, sample_row
from lakeops.sources.parquet import fetch_rows, read_parquet


def main(argv=None) -> None:
    p = parser(__doc__.splitlines()[0])
    p.add_argument("--path", required=True)
    args = p.parse_args(argv)
    owned = owns_session()
    spark = session("dataset_profile")
    df = read_parquet(spark, args.path, store=store_from(args))
    (summary,) = fetch_rows(profile(df), 1)
    LOG.info("Columns: %s", summary["columns"])
    LOG.info("Columns len: %s", summary["column_count"])
    for field in fetch_rows(describe_schema(df), 10_000):
        LOG.info("Field %s: %s %s nullable=%s", field["position"], field["name"], field["data_type"], field["nullable"])
    LOG.info("Row count: %s", summary["row_count"])
    LOG.info("Min date: %s", summary["min_date"])
    LOG.info("Max date: %s", summary["max_date"])
    LOG.info("Row example: %s", fetch_rows(sample_row(df), 1))
    finish(spark, owned)


if __name__ == "__main__":
    main()
