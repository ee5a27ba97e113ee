"""Toxicity on documents held out of training."""

import random

from recordsmith.llm import queries, toxicity


def test_held_out_documents(spark, data_root):
    base = str(data_root / "sf0.1")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = [r for r in queries.toxic_documents(spark, base).collect() if r.held_out and r.doc_id in labels]
    right = sum(r.predicted == labels[r.doc_id] for r in rows) / len(rows)
    found = [r.predicted for r in rows if labels[r.doc_id]]
    blamed = [r.predicted for r in rows if not labels[r.doc_id]]
    assert right > 0.95 and sum(found) > 0.7 * len(found) and sum(blamed) < 0.01 * len(blamed)


def test_odd_rows(spark):
    """Made-up rows: insults stand in for toxic language."""
    bad, good = "you stupid idiot go away now please ", "the quick brown fox jumps over lazy dogs "
    rows = [(i, f"w{i} " + (bad if i % 2 else good) * 5 + f" w{i}", 7) for i in range(60)] + [(90, None, 7), (91, "", 7), (92, "x" * 200000, 7), (92, "  \n", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(90, 1), (91, None), (500, 1), (3, 0)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = toxicity.score(docs, model).collect()
    assert len(scores) == len(rows) and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.keep_clean(docs, model).columns == docs.columns
    untrained = toxicity.train(docs, labels.where("toxic = 0"))
    assert toxicity.keep_clean(docs, untrained).count() == len(rows)
    assert toxicity.score(docs.where("false"), model).count() == 0


def test_long_documents_only(spark):
    """Made-up insults in ever new surroundings; all labelled texts are longer than what training reads of one."""
    pick = random.Random(1)
    syllables = ["ba", "de", "ri", "mo", "tu", "len", "sor", "vi"]

    def text(words):
        return " ".join(pick.choice(words) if pick.random() < 0.2 else "".join(pick.choices(syllables, k=pick.randrange(1, 5))) for _ in range(7000))

    docs = spark.createDataFrame([(i, text(["idiot", "stupid", "moron"] if i % 2 else ["house", "river", "garden"])) for i in range(40)], "doc_id long, text string")
    assert docs.where(f"length(text) <= {toxicity.SAMPLE_TEXT}").count() == 0
    model = toxicity.train(docs, spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id long, toxic int"))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(30, 40))
