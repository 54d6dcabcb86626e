"""The whole preparation of a small corpus, all texts made up."""
import collections
import glob

import corpus_pipeline
from growthframe.session import work_dir
from tests.llm.test_corpus_operators import frame, prose


def test_pipeline_keeps_clean_documents_and_one_of_each_copy(spark, tmp_path):
    shared = "this line stands at the end of many documents"
    clean = {k: prose(k, 120) for k in range(60)}
    texts = {**{k: f"{t}\n{shared}" for k, t in clean.items()}, **{100 + k: f"{clean[k]} end\n{shared}" for k in range(10)},
             **{200 + k: "spam offer click now " * 20 + prose(200 + k, 20) for k in range(40)}, 300: None, 301: ""}
    docs = frame(spark, list(texts.values()), list(texts)).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 200), 0) for k in texts if k < 300], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    stages, seen = corpus_pipeline.STAGES, docs
    for name, stage in stages[:3]:
        seen = stage(spark, seen, str(tmp_path))
        assert seen.columns == docs.columns, name
    kept = {r.doc_id: r.text for r in seen.collect()}
    assert set(range(60)) <= set(kept) and not any(100 <= k < 300 for k in kept)
    assert sum(shared in (t or "") for t in kept.values()) <= 1

    before = set(glob.glob(f"{work_dir(spark)}/growthframe-llm/*"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    left = set(glob.glob(f"{work_dir(spark)}/growthframe-llm/*")) - before
    assert len(left) == 1, left  # only the result stays
    filled = collections.Counter()
    for piece in pieces:
        filled[piece.sequence_id] += piece.length
    assert pieces and max(filled.values()) <= 2048 and {p.doc_id for p in pieces} <= set(kept)
