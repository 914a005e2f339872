from collections import Counter

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, apply_random_edits, prose
from tests.support import assert_rows_equal, create_df, collect_rows
from waybill import settings
from waybill.llm.recipe import WIDE_ROW_SETTINGS
from waybill.llm.sharding import write_shards
from waybill.sources.storage import snapshot

BENCHMARK_TEXT = prose(500, 30)


def dataset(spark, dataset_dir, rows):
    # The extra column names deliberately collide with the operators' internal columns.
    colliding_columns = [
        f"0 AS {name}" for name in ("score", "kept", "size", "key", "group", "id")
    ]
    docs_df = create_df(spark, rows, DOCUMENT_SCHEMA).selectExpr(
        "*", *colliding_columns
    )
    docs_df.write.parquet(f"{dataset_dir}/documents.parquet")
    benchmark_df = create_df(
        spark, [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{dataset_dir}/benchmark.parquet")
    return docs_df


def test_each_stage_produces_expected_rows(spark, tmp_path):
    clean_rows = [(n, prose(n, 100), "xx", f"source {n % 3}", None) for n in range(60)]
    bad_texts = [
        None,
        "1 2 3",
        clean_rows[0][1],
        apply_random_edits(clean_rows[1][1], 1, 1),
        f"{prose(99, 80)} {BENCHMARK_TEXT}",
    ]
    rows = clean_rows + [
        (n, text, None, None, None) for n, text in enumerate(bad_texts, start=100)
    ]
    docs_df = dataset(spark, tmp_path, rows)
    columns, ids_by_stage = docs_df.columns, {}
    with settings.overridden(spark, WIDE_ROW_SETTINGS):
        for name, stage in corpus_pipeline.STAGES:
            assert docs_df.columns == columns
            docs_df = snapshot(stage(spark, docs_df, str(tmp_path)))
            ids_by_stage[name] = sorted(row[0] for row in collect_rows(docs_df))

    assert ids_by_stage["language_id"] == [*range(60), 102, 103, 104]
    assert ids_by_stage["near_dedup"] == [*range(60), 104]
    assert ids_by_stage["decontamination"] == [*range(60)]
    assert Counter(n % 3 for n in ids_by_stage["mixing"]) == {0: 40, 1: 33, 2: 17}
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and docs_df.columns == [
        *columns,
        "shard",
        "slot",
    ]

    write_shards(docs_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 16


def test_empty_corpus_produces_no_shards_and_restores_session_config(spark, tmp_path):
    dataset(spark, tmp_path, [])
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
    assert not any(spark.conf.get(key, None) for key in WIDE_ROW_SETTINGS)
