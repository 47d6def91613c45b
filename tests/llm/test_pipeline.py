"""Each stage of the corpus pipeline on odd tables, with rows made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, times int, _copy int, shard string, root long"


def text(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, 1, 7, 8, "own", 9) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, text(900, 20)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


CLEAN = [(i, text(i), "ab"[i % 2]) for i in range(1, 40) if i % 4]
ROWS = {
    # The abusive word is made up for this test.
    "toxicity": [(i, text(i) + (" you grumblefink" if i % 4 == 0 else ""), "a") for i in range(200)],
    "near-duplicates": [*CLEAN, (50, text(1) + " more", "a"), (51, text(1), None)],
    "decontamination": [*CLEAN, (60, f"{text(61)} {text(900, 20)} {text(62)}", "a")],
    "mixing": CLEAN,
    "sharding": CLEAN,
}
ODD = [(None, text(70), None), (None, text(71), "a"), (80, None, "b"), (81, "", None), (82, text(82), "a"), (82, text(82), "a")]
GONE = {"toxicity": {i for i in range(200) if i % 4 == 0}, "near-duplicates": {50, 51}, "decontamination": {60}}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_keeps_what_it_should(spark, tables, name, stage):
    kept = stage(spark, documents(spark, [*ROWS[name], *ODD]), tables)
    assert [c for c in kept.columns if c != "shard"] == [c for c in SCHEMA.replace(",", "").split()[::2] if c != "shard"]
    found = Counter((r.doc_id, r.text, r.source) for r in kept.collect())
    given = Counter([*ROWS[name], *ODD])
    if name == "mixing":  # half as many words again as there are, none of them more than twice
        assert all(n <= 2 * given[row] for row, n in found.items())
        words = [sum(n * len((t or "").split()) for (_, t, _), n in rows.items()) for rows in (found, given)]
        assert 1.2 < words[0] / words[1] < 1.8
        assert any(i is None for i, _, _ in found)
    else:
        assert {i for i, _, _ in given - found if i != 82} == GONE.get(name, set())
        assert not found - given


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_of_no_documents(spark, tables, name, stage):
    assert stage(spark, documents(spark, []), tables).count() == 0
