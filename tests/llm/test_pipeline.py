"""Every stage of the corpus pipeline on odd rows (the texts are made up for the test)."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline

RNG = random.Random(4)
text = lambda n: " ".join("".join(RNG.choices(["ka", "lo", "mi", "ren", "tu", "so"], k=3)) for _ in range(n))
PASSAGE, TWICE = text(40), text(120)
KEY = "Zx9Qw7Lk3Vb8Nm2Rt6Yp1Ud4"
# ``_number`` and ``length`` clash with names that stages could use themselves.
ROWS = [(None, None, 1, "a"), (1, None, 1, "a"), (2, "", None, None), (3, TWICE, 3, "b"), (4, TWICE, 4, "b"), (4, TWICE, 4, "b"),
        (5, f"{text(30)} {PASSAGE} {text(30)}", 5, "c"), (6, f"{text(50)} {KEY} end", 6, "d"), (7, text(90) + " zapfool", 7, "e"),
        (8, text(9000), 8, "f"), *((k, text(80), k, "g") for k in range(20, 30))]


@pytest.fixture(scope="module")
def folder(spark) -> str:
    path = tempfile.mkdtemp(prefix="redress-test-")
    toxic = [(k, int(k % 4 == 0), text(60) + (" zapfool" if k % 4 == 0 else "")) for k in range(100, 500)]
    spark.createDataFrame([(k, t) for k, t, _ in toxic], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    rows = [*ROWS, *((k, t, 0, "h") for k, _, t in toxic)]
    spark.createDataFrame(rows, "doc_id long, text string, _number int, length string").write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_does_its_part_and_keeps_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = lambda frame: sorted(str(r["doc_id"]) for r in frame.select("doc_id").collect())
    odd = docs.where("doc_id is null or doc_id < 100")
    stages = dict(corpus_pipeline.STAGES)
    # The classifier learns from the labelled documents in ``docs``.
    clean = stages["toxicity"](spark, docs, folder)
    assert clean.columns == docs.columns
    assert set(ids(odd)) - set(ids(clean)) == {"7"}
    one_each = stages["near_duplicates"](spark, odd, folder)
    assert one_each.columns == docs.columns and sum(i in ("3", "4") for i in ids(one_each)) == 1
    assert len(ids(one_each)) == len(ROWS) - 2
    assert {tuple(r) for r in one_each.collect()} <= set(ROWS)
    assert set(ids(odd)) - set(ids(stages["decontamination"](spark, odd, folder))) == {"5"}
    safe = {r["doc_id"]: r["text"] for r in stages["secrets"](spark, odd, folder).collect()}
    assert "[secret]" in safe[6] and KEY not in safe[6]
    assert all(safe[r[0]] == r[1] for r in ROWS if r[0] not in (6, None))
    packed = stages["packing"](spark, odd, folder)
    assert set(ids(packed)) == set(ids(odd))


def test_stages_take_empty_tables(spark, folder):
    nothing = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    assert all(stage(spark, nothing, folder).count() == 0 for _, stage in corpus_pipeline.STAGES)
