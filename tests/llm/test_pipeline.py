import pytest

import corpus_pipeline
from lakeops.sources.parquet import read_table


def test_stages_keep_columns_and_take_effect(spark, small, tmp_path):
    docs = read_table(spark, small, "documents")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        stage(spark, docs, small).write.parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.count())
        if name != "tokens":
            assert docs.columns == columns
    assert counts[0] > counts[1] == counts[2] > counts[3] >= counts[4] == counts[5]


@pytest.mark.parametrize("stage", range(5))
def test_odd_rows(spark, small, odd_rows, stage):
    function = corpus_pipeline.STAGES[stage][1]
    assert function(spark, odd_rows, small).count() <= 9
    assert function(spark, odd_rows.limit(0), small).count() == 0
