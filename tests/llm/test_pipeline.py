from collections import Counter

import pytest

import corpus_pipeline
from tempolake.llm import queries
from tempolake.llm.jaccard_join import JaccardJoin
from tempolake.scratch import materialize
from tempolake.sources.literal import literal_frame
from tests.helpers import as_multiset
from tests.llm.test_jaccard_join import brute_force_components

TABLES = ("documents", "labels", "benchmark")


@pytest.fixture(scope="module")
def folder(spark, folders, tmp_path_factory):
    """The sample tables, plus edge-case documents and columns that collide with operator columns."""
    output_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        name: queries.read_table(spark, folders["medium"], name) for name in TABLES
    }
    docs = tables["documents"]
    edge_cases = [
        (1000, None, None, None, None),
        (1001, "", "en", None, 0),
        (None, "Of the.", "", "", 1),
    ]
    duplicates = docs.filter("doc_id < 3")
    docs = docs.union(literal_frame(spark, edge_cases, docs.schema.toDDL())).union(
        duplicates
    )
    tables["documents"] = docs.selectExpr(
        "*", "'x' AS score", "'x' AS size", "'x' AS copies"
    )
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_transforms_previous_stage_output(spark, folder):
    outputs = [queries.read_table(spark, folder, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], folder)))
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[:-1])
    raw, filtered, deduplicated, clean, mixed, tokens = (df.collect() for df in outputs)

    labels = queries.read_table(spark, folder, "labels").collect()
    retained_ids = {row.doc_id for row in filtered}
    assert as_multiset(filtered) < as_multiset(raw)
    assert sum(
        (row.doc_id in retained_ids) == row.quality for row in labels
    ) > 0.95 * len(labels)

    texts = [row[:2] for row in filtered if row.doc_id is not None]
    canonical_ids = {
        component for *_, component in brute_force_components(texts, JaccardJoin())
    }
    assert as_multiset(deduplicated) == as_multiset(
        {row for row in filtered if row.doc_id in {None, *canonical_ids}}
    )

    items = [
        row.text for row in queries.read_table(spark, folder, "benchmark").collect()
    ]
    contaminated = [
        row for row in deduplicated if any(item in (row.text or "") for item in items)
    ]
    assert contaminated and as_multiset(clean) == as_multiset(
        deduplicated
    ) - as_multiset(contaminated)

    assert set(mixed) <= set(clean) and set(as_multiset(mixed).values()) == {1, 2}
    word_counts = [
        sum(len((row.text or "").split()) for row in rows) for rows in (clean, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.01)

    assert Counter(row.doc_id for row in tokens) == Counter(row.doc_id for row in mixed)
    assert as_multiset(corpus_pipeline.run(spark, folder)) == as_multiset(tokens)


def test_empty_tables_produce_empty_token_files(spark, folder, tmp_path):
    for name in TABLES:
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/tokens").count() == 0
    assert (tmp_path / "tokens" / "manifest").exists()
