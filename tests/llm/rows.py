"""Small document tables made up for the tests, with the rows that break careless code."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows, schema=DOCUMENTS):
    """``(doc_id, text)`` or ``(doc_id, text, source)`` rows as a table like the corpus."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1]) if r[1] is not None else None) for r in rows]
    return spark.createDataFrame(full, schema)


def corpus(spark, tmp_path, rows):
    """The same table written as a corpus folder."""
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def sentence(seed, words=60):
    """Words that are the same for the same seed and unlike those of another."""
    return " ".join(f"w{seed}x{i * 7919 % 1000}" for i in range(words))
