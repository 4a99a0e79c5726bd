import corpus_pipeline


def test_each_stage_acts_on_what_the_last_one_kept(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns, name
        kept = corpus_pipeline.materialize(kept, "kept")
        sizes.append(kept.count())
        docs = kept
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > 0.5 * sizes[0]
    assert not docs.where("text rlike '[0-9a-f]{24,}'").count()
    packed = corpus_pipeline.pack_sequences(spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == sizes[4]


def test_texts_that_differ_in_their_last_tenth_are_near_copies(spark, make_docs):
    words = [f"w{i}" for i in range(1220)]
    texts = [" ".join(words[:1000]), " ".join(words[:900] + words[1000:1100]), " ".join(words[:880] + words[1100:1220])]
    # Of the five-word shingles, the second text shares 896 of 1,096 with the first, the third 876 of 1,116 with either.
    kept = corpus_pipeline.remove_near_copies(spark, make_docs(texts), "")
    assert {r.doc_id for r in kept.collect()} == {0, 2}


def test_secrets_are_blanked_whatever_the_columns(spark, make_docs):
    # A made-up credential; the table also has columns named like those used inside.
    docs = make_docs(["nothing here", "token = abcdef123 end", None, ""], extra=True)
    clean = corpus_pipeline.blank_secrets(spark, docs, "")
    assert clean.columns == docs.columns
    assert [(r.text, r.n_chars, r.spans) for r in clean.orderBy("doc_id").collect()] == [("nothing here", 12, "x"), ("[redacted] end", 14, "x"), (None, None, "x"), ("", 0, "x")]
