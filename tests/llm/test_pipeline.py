import corpus_pipeline


def unique(name, n):
    return " ".join(f"{name}{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(n))


def test_stages_pass_on_what_they_keep(spark, documents):
    shared = unique("shared", 60)
    rows = [(i, unique(f"d{chr(97 + i)}", 80) + "\n" + shared, "s") for i in range(8)]
    rows += [(20, rows[3][1], "s"), (21, "too short", "s"), (None, None, None)]
    docs, kept = documents(rows), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        done = stage(spark, docs, "")
        assert done.columns == docs.columns
        docs = spark.createDataFrame(done.collect(), docs.schema)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality rules"]) == {*range(8), 20}
    assert set(kept["near-duplicates"]) == set(range(8))
    assert shared in kept["line dedup"][0] and not any(shared in kept["line dedup"][i] for i in range(1, 8))
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    packed = corpus_pipeline.pack_sequences(spark, mixed, "").collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in mixed.collect()}


def test_one_of_many_edited_copies_stays_whole(spark, documents):
    lines = [unique(f"line{chr(97 + k)}", 30) for k in range(10)]
    rows = []
    for i in range(400):
        edited = " ".join([*lines[i % 10].split()[:15], *unique(f"e{i}x", 15).split()])
        rows.append((i + 5, "\n".join([*lines[:i % 10], edited, *lines[i % 10 + 1:]]), "s"))
    rows.append((1, "\n".join(lines[:1]), "s"))  # too short to be kept
    kept = {r.doc_id: r.text for r in corpus_pipeline.apply_quality_rules(spark, documents(rows), "").collect()}
    assert kept == {5: rows[0][1]}


def test_kept_documents_lose_their_boilerplate(spark, documents):
    own = [unique(f"own{chr(97 + i)}", 60) for i in range(12)]
    rows = [(i, f"Share  this {i % 9}\n{own[i]}\n\nback to top", "s") for i in range(12)] + [(50, f"{own[0]} more\nback to top", None)]
    found = corpus_pipeline.apply_quality_rules(spark, documents([*rows, rows[3]]), "").collect()
    assert len(found) == 14
    assert {r.doc_id: r.text for r in found} == {0: rows[0][1], 50: rows[12][1], **{i: f"{own[i]}\n" for i in range(1, 12)}}


def test_empty_and_odd_tables(spark, documents, odd_rows):
    for docs in (documents([]), documents(odd_rows)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, docs, "").collect()
