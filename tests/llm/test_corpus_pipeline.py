"""The corpus pipeline on made-up documents, with odd rows and columns that its steps also add."""

import os

import corpus_pipeline
from tests.llm.samples import ODD_TEXTS, prose


def test_pipeline_filters_cleans_and_encodes(spark, tmp_path):
    own = [prose(i, 120) for i in range(40)]
    passage = " ".join(own[7].split()[20:40])
    texts = [*(f"Menu\n{t}" for t in own), own[3] + " end", own[3], *ODD_TEXTS, prose(99, 20_000)]
    docs = [(i, t, "en", "site", len(t or ""), "mine", 5) for i, t in enumerate(texts)] + [(0, "Menu\n" + own[0], "en", "site", 1, "mine", 5)]
    root = str(tmp_path)
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string, n_chars long, quality string, n_dropped_lines int"),
              "labels": ([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int"), "benchmark": ([(1, passage)], "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(root, f"{name}.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, root).collect()}
    kept = set(range(40)) - {7} | {len(texts) - 1}
    assert kept - set(got) <= {3} and set(got) <= kept | {40, 41, 49, 50}  # one of the copies of 3 stays, and one of a repeated odd text
    assert all(got[i].text == own[i] and got[i].n_chars == len(own[i]) for i in kept & set(range(40)) & set(got))
    assert {(r.quality, r.n_dropped_lines, r.restored) for r in got.values()} == {("mine", 5, True)}


def test_pipeline_on_empty_tables(spark, tmp_path):
    schemas = {"documents": "doc_id long, text string, lang string, source string, n_chars long",
               "labels": "doc_id long, quality int, toxic int", "benchmark": "item_id long, text string"}
    for name, schema in schemas.items():
        spark.createDataFrame([], schema).write.parquet(os.path.join(str(tmp_path), f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
