"""Corpus operators against brute force, round trips and held-out labels, on small made-up rows with odd ones among them."""

import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shoplake.llm import embeddings, extraction, fingerprints, language, mixing, quality, simhash, tokens, toxicity, warc

RNG = random.Random(4)
WORDS = ["".join(RNG.choice("abdeghiklmnorstu") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def prose(n: int) -> str:
    return " ".join(RNG.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [prose(RNG.randint(5, 120)) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1] + " end", None, "", " \n\t ", "one", "Two Words", prose(20_000), "é" * 3000]
    rows = [(i * 3, t, [None, "a", "b", "é"][i % 4], i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, simhash int").repartition(3)


def test_toxicity_learns_words_and_beginnings(spark):
    # Made-up insults: "zorkel", and words that begin with "vrumb".
    rows, labels = [], []
    for i in range(400):
        bad = i % 4 == 0
        extra = [RNG.choice(["zorkel", "vrumb" + RNG.choice(WORDS)]) for _ in range(3)] if bad else []
        words = prose(60).split() + extra
        RNG.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, toxic int")
    lexicon = toxicity.fit(docs, known)
    new = spark.createDataFrame([(1, f"{prose(30)} z0rk3l {prose(9)} Zоrkel vrumbax"), (2, prose(50)), (3, None), (4, "Put it in the trash can.")],
                                "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score(new, lexicon, ["doc_id"]).collect()}
    assert score[1] > 0.7 > max(score[2], score[3], score[4])
    assert toxicity.fold("Ïd10t, 455 x") .split() == ["idiot", "x"]


def test_a_one_stands_for_either_letter(spark):
    # Made-up texts with disguised insults, judged by the words known before any label is seen.
    texts = ["you c1own", "what a 1oser", "worth1ess", "assho1e", "1d10t", "CLOWN", "a kind word", "circus c1own"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lexicon = toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score > 0.7 for r in toxicity.score(docs, lexicon, ["doc_id"]).orderBy("doc_id").collect()] == [True] * 6 + [False] * 2


def test_quality_learns_from_documents_and_handles_empty_tables(spark, docs):
    rows = [(i, prose(200) if i % 3 else prose(80) + " " + "$$% " * 60 + prose(40)) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(160)], "doc_id long, quality int")
    model = quality.fit(frame, labels)
    held = quality.score(frame.where("doc_id >= 160"), model, ["doc_id"]).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score(docs, model, ["doc_id", "simhash"]).collect())
    assert quality.score(frame.limit(0), quality.fit(frame, labels.limit(0)), ["doc_id"]).count() == 0


def test_language_follows_switches():
    sizes, rng = np.array([1, 64, 200, 7]), np.random.default_rng(0)
    scores, moves = rng.normal(0, 2, (sizes.sum(), 3)).astype(np.float32), rng.normal(0, 1, (3, 3)).astype(np.float32)
    assert np.allclose(language.marginals(scores, sizes, moves), language.forward_backward(scores, sizes, moves)[0], atol=1e-5)
    a, b = [w + "ung" for w in WORDS], ["qu" + w for w in WORDS]
    model = language.train([([RNG.choice(x) for _ in range(100)], y) for _ in range(30) for y, x in enumerate((a, b))], ["de", "fr"])
    found = language.marginals(model.emissions(a[:20] + b[:20]), np.array([40]), model.moves).argmax(1)
    assert found.tolist() == [0] * 20 + [1] * 20


def test_language_of_odd_texts(spark):
    rows = [(i, " ".join(w + "ung" for w in prose(30).split()), "de") for i in range(30)] + [(90, None, None), (91, "12 !", None), (92, "xung yung", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language.identify(docs, language.fit(docs), ["doc_id"]).collect()}
    assert (got[90], got[91], got[92]) == ("und", "und", "de")


def test_mix_reaches_its_targets(docs):
    rows = mixing.mix(docs).collect()
    assert len(rows) == docs.count() and all(0 <= r.copies <= 3 for r in rows)
    taken, target = {}, {r.source: r.target for r in rows}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r.copies * r["size"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert sorted((r.doc_id, r.copies) for r in rows) == sorted((r.doc_id, r.copies) for r in mixing.mix(docs.repartition(7)).collect())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_simhash_groups_equal_brute_force(docs):
    def plain(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: plain(r.text) for r in docs.collect()}
    group = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            group[i] = min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3)
    got = simhash.near_duplicates(docs.drop("simhash"), ["doc_id"]).collect()
    assert {r.doc_id: (r.simhash % 2**64, r.component_id) for r in got} == {i: (prints[i], group[i]) for i in prints}


def test_shared_chunks_are_encoded_once_and_joins_mended():
    rng = random.Random(8)
    words = ["naïve", "it's", "e\u0301te\u0301", "日本語の文", "x1234", "don't", "--", "🙂ok", "antidisestablishment", "\u00a0", "B.C."]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\n", "", "\t "]) for _ in range(n))
    shared = text(6000)
    encoder = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain = lambda t: np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u4").tobytes()
    texts = [text(900) + shared + text(900), shared, "a" * 30_000, text(5) + "q" * 9000 + shared, " ", ""]
    assert encoder.encode(texts[:1]) == [plain(texts[0])]
    sent, encode = [], encoder._ids
    encoder._ids = lambda new: sent.extend(new) or encode(new)
    assert encoder.encode(texts[1:2]) == [plain(shared)]
    assert sum(map(len, sent)) < len(shared.encode()) / 2
    assert encoder.encode(texts) == [plain(t) for t in texts]
    # A tokenizer that ties neighbouring words together never agrees at a join, so the text is encoded whole.
    encoder = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    encoder._ids = lambda new: [np.array([len(t), len(t) + 1], "<u4").tobytes() for t in new]
    assert encoder.encode([shared]) == encoder._ids([shared.encode()])


def test_tokens_equal_the_tokenizer_on_whole_texts(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    odd = ["a<|endoftext|> b", "x\x1cy\x85z w", "é ́a 's'tis", "no" * 4000]
    assert tokens.Encoder(path).encode(odd) == [np.array(whole.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in odd]
    encoded = tokens.encode(docs, path, ["doc_id", "text"])
    for r in tokens.decode(encoded, path, ["text", "tokens"]).collect():
        ids = whole.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.tokens), "<u4").tolist() == ids and r.decoded == whole.decode(ids, skip_special_tokens=False)


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/é", "<p>x"), (2, None, "<p>x"), (3, "u\r\nv", None), (4, "w", ""), (5, "z", "é" * 300_000)]
    folder = f"file://{tmp_path}/archives"
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = {r.page_id: r for r in warc.read_archives(index, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert got[5].html == "é" * 300_000 and got[1].payload_bytes == 4 and got[1].payload_digest == warc.digest(b"<p>x")


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(200, 32))
    rows = np.concatenate([base, base[:40] + 0.12 * rng.normal(size=(40, 32)), base[:10], base[:10] * 2]).astype(np.float32)
    units = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate([*rows.tolist(), *odd])], "vec_id long, embedding array<float>")
    got = {r.vec_id: r for r in embeddings.near_vectors(frame).collect()}
    assert [got[i].n_links for i in range(len(got))] == [*(near.sum(1) - 1).tolist(), *[0] * len(odd)]
    assert all(got[j].component_id == got[i].component_id for i, j in zip(*np.nonzero(near), strict=True))


def test_main_text_leaves_out_what_surrounds_it():
    page = ("<title>t</title><body class='has-sidebar'><nav>menu</nav><div class=with-sidebar><article><h1>A&amp;<b>b</b>c</h1><p>one<br>two&nbsp; x"
            "<p>y<div class='ad'>buy</div><form>f</form><section id=comments><p>hi</section></article></div><footer>foot</footer>")
    assert extraction.main_text(page) == "A&bc one two x y"
    assert [extraction.main_text(t) for t in ("", "<script>x", "x < y", "<p>a<!-- b")] == ["", "", "x < y", "a"]


def test_names_that_only_contain_a_purpose_remove_nothing():
    article = ("<article><section id='related-work'><h2>Related work</h2><p>a</section><h2 id='how-to-search'>How to search</h2><h2 id=search>Search</h2>"
               "<section id='share'><h3>Share</h3><p>b</section><div class='related-posts'>more</div><div id='sidebar-left'><h3>Menu</h3></div></article>")
    assert extraction.main_text(article) == "Related work a How to search Search Share b"
    assert extraction.main_text("<div class='content has-sidebar'><p>text</div><div class='sidebar wide'>x</div><div class=cookieBanner>y</div>") == "text"


def test_what_a_site_repeats_is_unimportant(spark):
    rows = [(i, "http://a.example/x", f"<div><p>{prose(20)}</p></div><div id=x1>Same on all pages</div>") for i in range(12)]
    pages = spark.createDataFrame([*rows, (90, None, None)], "page_id long, url string, html string")
    got = [r.text for r in extraction.extract(pages, ["page_id"]).collect()]
    assert len(got) == 13 and not any("Same" in t for t in got) and sum(len(t) > 20 for t in got) == 12


def test_what_a_site_repeats_in_its_articles_is_unimportant(spark):
    # A made-up notice under a name that says nothing; the heading is the same everywhere, too, but belongs to the text.
    texts = {i: prose(40) for i in range(12)}
    rows = [(i, f"http://a.example/{i}", f"<article><h2>Method</h2><p>{t}</p><div class=zork><p>Join our club</p></div></article>") for i, t in texts.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extraction.extract(pages, ["page_id"]).collect()} == {i: f"Method {t}" for i, t in texts.items()}


def test_copies_of_a_page_keep_their_text(spark):
    # Made-up hosts: one stores a page under many addresses, one nearly so, with an article or without one.
    same, rows, want = prose(40), [], {}
    for kind, (a, b) in enumerate((("<article>", "</article>"), ("<div>", "</div>"))):
        for i in range(24):
            text = prose(40) if i >= 20 else same
            seen = f" {i} views" if kind == 1 and i < 20 else ""
            html = f"<html><head><title>{i}</title><script>id={i}</script></head><body>{a}<p>{text}</p>{b}<i>{seen}</i></body></html>"
            rows.append((kind * 100 + i, f"http://{kind}.example/{i}", html))
            want[kind * 100 + i] = text + seen
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extraction.extract(pages, ["page_id"]).collect()} == want


def test_fingerprints_see_the_next_document(docs):
    def compute(keys, texts, following):
        import pyarrow as pa

        return [pa.array(keys, pa.int64()), pa.array(texts, pa.string()), pa.array(following, pa.string())]

    plain = sorted((r.doc_id, r.text or "") for r in docs.collect())
    got = sorted(tuple(r) for r in fingerprints.with_next(docs, compute, "a bigint, b string, c string", ranges=7).collect())
    assert got == [(k, t, plain[(i + 1) % len(plain)][1]) for i, (k, t) in enumerate(plain)]
    text = prose(3000)
    assert b"".join(fingerprints.chunks(text.encode())) == text.encode()
    own = fingerprints.digests(text)
    assert fingerprints.contained(own, fingerprints.digests("new start " + text)) > 0.95
    assert fingerprints.contained(own, fingerprints.digests(fingerprints.edited(text, prose(3000)))) == pytest.approx(0.75, abs=0.05)


def test_repeated_and_missing_ids_neither_multiply_nor_lose_documents(spark, docs):
    texts = [prose(60) for _ in range(40)]
    rows = [(None if i % 4 == 0 else i % 7, t, "ab"[i % 2]) for i, t in enumerate(texts)]
    frame = spark.createDataFrame([*rows, *rows[:9], *rows[:9], (90, texts[1], "a")], "doc_id long, text string, source string")
    left = corpus_pipeline.drop_near_duplicates(spark, frame, "")
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(map(repr, rows))
    for table in (frame, docs):
        want = {}
        for r in mixing.mix(table).collect():
            want[r.doc_id, r.source, r["size"]] = want.get((r.doc_id, r.source, r["size"]), 0) + r.copies
        got = {}
        for r in corpus_pipeline.mix_sources(spark, table, "").collect():
            k = r.doc_id, r.source, len((r.text or "").split())
            got[k] = got.get(k, 0) + 1
        assert got == {k: n for k, n in want.items() if n}


def test_copies_with_equal_keys_are_mixed_alike(docs):
    twice = docs.union(docs)
    found = mixing.mix(twice).groupBy("doc_id").agg(F.count_distinct("copies").alias("n"), F.count("*").alias("rows"))
    assert {(r.n, r.rows) for r in found.collect()} == {(1, 2)}
