"""Made-up documents with the oddities that every operator must survive."""

DOCS = "doc_id long, text string, score string, n_tokens string, component_id string, shard string"


def documents(spark, *texts, first_id=0):
    """One document per text, with extra columns named like those the operators return."""
    return spark.createDataFrame([(first_id + i, t, "s", "n", "c", "h") for i, t in enumerate(texts)], DOCS)


def odd_documents(spark):
    """A NULL, an empty and a very long text, white space alone, and a row that occurs twice."""
    texts = documents(spark, None, "", "one two three four five " * 20_000, " \n\t ", "a b")
    return texts.union(texts.where("doc_id = 4"))
