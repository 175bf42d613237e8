"""Each operator against a plain computation of the same result, with odd rows among the input."""

import base64
import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bilby.llm import (boilerplate, chat, decontamination, identifiers, jaccard, pieces, quality, toxicity, url_rules, warc)
from tests.llm.samples import DOCS, ODD_TEXTS, documents, prose


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_contamination_equals_window_search(spark):
    items = [(1, prose(5, 30)), (2, prose(6, 10)), (3, "Short River"), (4, None), (5, ""), (6, prose(5, 30)), (None, prose(7, 12))]
    texts = [*ODD_TEXTS, prose(5, 30), prose(8, 50) + " " + prose(5, 30)[40:160] + " " + prose(9, 9),
             prose(6, 10).upper(), "a short, river b", prose(6, 9), prose(7, 12) * 2]
    fold = str.maketrans(ascii_uppercase, ascii_lowercase)
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(fold))
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for p in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows[tuple(w[p:p + 10])].add(str(item) if item is not None else None)
    want = []
    for i, text in enumerate(texts):
        w, hit, found = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for p in range(len(w) - n + 1):
                if tuple(w[p:p + n]) in windows:
                    hit.update(range(p, p + n))
                    found |= windows[tuple(w[p:p + n])]
        found -= {None}
        want.append((i, len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)))
    bench = spark.createDataFrame(items, "item_id long, text string")
    docs = documents(spark, texts)
    assert sorted(map(tuple, decontamination.contamination_report(docs, bench).collect())) == want
    kept = decontamination.drop_contaminated(docs, bench)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [w[0] for w in want if not w[-1]]
    assert decontamination.contamination_report(docs, bench.limit(0)).filter("contaminated").isEmpty()


def test_boilerplate_equals_line_counts(spark):
    long = [f"{prose(70 + i, 12)}" for i in range(12)]
    copies = ["\n".join([*long[:i], prose(90 + i, 12), *long[i + 1:]]) for i in range(12)]  # a line of each is edited
    pages = [*(f"Menu\n{prose(i, 30)}\n  Menu\nContact" for i in range(20)), *copies, *ODD_TEXTS, "Menu", "Contact\nMenu\n" + prose(60, 9_000)]
    docs = documents(spark, pages * 2)  # exact copies count once
    real = {p: [x for x in p.split("\n") if x.strip(" ")] for p in pages if p is not None}

    def ratio(line, of):
        return sum(line.strip(" ") in {x.strip(" ") for x in real[p]} for p in of)

    frequent = {x.strip(" ") for own in real.values() for x in own if ratio(x, real) > max(4, 0.1 * len(real))}
    own_text = [p for p, lines in real.items() if sum(len(x) for x in lines if x.strip(" ") in frequent) <= 0.7 * sum(map(len, lines))]
    bad = {x for x in frequent if ratio(x, own_text) > max(4, 0.1 * len(real))}
    assert bad == {"Menu", "Contact"} and frequent > bad
    for r in boilerplate.drop_boilerplate(docs, max_ratio=0.1).collect():
        lines = [] if (page := pages[r.doc_id % len(pages)]) is None else page.split("\n")
        kept = [x for x in lines if x.strip(" ") not in bad]
        assert (r.text, r.n_dropped_lines) == (None if page is None else "\n".join(kept), len(lines) - len(kept))
    assert boilerplate.drop_boilerplate(docs.limit(0)).isEmpty()


def test_near_duplicate_classes_equal_all_pairs(spark):
    base = prose(2, 300).split()
    edited = [" ".join(base[:k * 7] + [f"new{k}"] + base[k * 7 + 1:]) for k in range(30)]
    texts = [*ODD_TEXTS, " ".join(base), *edited, *[prose(100 + i, 60) for i in range(20)], "one"]
    sets = [jaccard.shingles(t) for t in texts]
    root, links = list(range(len(texts))), Counter()
    for i in range(len(texts)):
        for j in range(i):
            if len(sets[i]) and jaccard.similarity(sets[i], sets[j]) >= 0.8:
                links.update((i, j))
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: min(i for i, x in enumerate(root) if x == r) for r in root}
    docs = documents(spark, texts)
    got = jaccard.near_duplicate_classes(docs).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == [(i, least[r], links[i]) for i, r in enumerate(root)]
    kept = jaccard.drop_near_duplicates(docs.union(docs.filter("doc_id = 7")))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(least.values()))


def test_long_copies_alike_only_through_their_original_are_one_class(spark, monkeypatch):
    base = prose(3, 1000).split()
    texts = [" ".join(base)]
    for seed in range(300):
        places = set(np.random.default_rng(seed).choice(1000, 15, replace=False).tolist())
        texts.append(" ".join(f"new{seed}" if i in places else w for i, w in enumerate(base)))
    sets = [jaccard.shingles(t) for t in texts]
    assert all(jaccard.similarity(sets[0], s) >= 0.8 for s in sets) and jaccard.similarity(sets[1], sets[2]) < 0.8
    monkeypatch.setattr(jaccard, "TEXT_BLOCK", 128)
    got = jaccard.near_duplicate_classes(documents(spark, [*texts, texts[5]])).collect()
    assert Counter(r.class_id for r in got) == {0: 302}
    links = [sum(jaccard.similarity(s, other) >= 0.8 for other in [*sets, sets[5]]) - 1 for s in [*sets, sets[5]]]
    assert {r.doc_id: r.n_links for r in got} == dict(enumerate(links)) and links[0] == 301


def test_classes_of_large_groups(spark, monkeypatch):
    # Each text of the chain is similar to its few next ones only; edits of the star stay near their original.
    monkeypatch.setattr(jaccard, "TEXT_BLOCK", 8)
    words, texts = prose(41, 200).split(), []
    for i in range(60):
        words[i * 3] = f"new{i}"
        texts.append(" ".join(words))
    star = prose(42, 300).split()
    texts += [" ".join([*star[:i * 4], f"own{i}", *star[i * 4 + 1:]]) for i in range(70)]
    docs = documents(spark, texts)
    assert sorted(r.doc_id for r in jaccard.drop_near_duplicates(docs).collect()) == [0, 60]
    classes = jaccard.near_duplicate_classes(docs).select("class_id").distinct().collect()
    assert sorted(r.class_id for r in classes) == [0, 60]


def test_comparisons_grow_with_a_group_of_copies(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "TEXT_BLOCK", 16)
    compared, dealt = jaccard._compared, []

    def counted(texts, threshold):
        dealt[-1] += texts.count()
        return compared(texts, threshold)
    monkeypatch.setattr(jaccard, "_compared", counted)
    words = prose(43, 900).split()
    for n in (100, 200):
        dealt.append(0)
        texts = [" ".join([*words[:i * 4], f"own{i}", *words[i * 4 + 1:]]) for i in range(n)]
        assert jaccard.drop_near_duplicates(documents(spark, texts)).count() == 1
    assert dealt[1] < 3 * dealt[0] and dealt[1] < 4 * 200


def test_pruning_loses_fewer_pairs_at_the_threshold_than_the_bands():
    p, n = 0.8 + 0.2 / 256, jaccard.STEP
    step = [math.comb(n, k) * p**k * (1 - p)**(n - k) for k in range(n + 1)]
    alive = np.ones(1)
    for seen in range(n, jaccard.VALUES + 1, n):
        alive = np.convolve(alive, step)
        alive[:jaccard.least_matches(0.8, seen, jaccard.TOLERANCE)] = 0
    assert 1 - alive.sum() < (1 - 0.8**jaccard.ROWS)**jaccard.BANDS


def test_large_bucket_gives_few_pairs_and_one_class():
    values = np.random.default_rng(0).integers(0, 256, (1, jaccard.VALUES), dtype=np.uint8).repeat(500, axis=0)
    values[np.arange(500), np.arange(500) % 120] ^= 1
    limits = [(i, jaccard.least_matches(0.8, i + jaccard.STEP, jaccard.TOLERANCE)) for i in range(0, jaccard.VALUES, jaccard.STEP)]
    assert len(jaccard.pairs_in_bucket(values, limits)) == 499


@pytest.fixture(scope="module")
def model():
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_pieces_have_the_best_score_and_restore_the_text(spark, model):
    docs = documents(spark, ODD_TEXTS)
    got = pieces.decode_ids(pieces.encode_texts(docs, model, check="restored"), model).orderBy("doc_id").collect()
    assert [r.decoded for r in got] == ODD_TEXTS and all(r.restored in (True, None) for r in got)
    by_bytes = {p: s for p, s in zip(model.bytes, model.scores) if len(p) > 1 or p.isalpha()}
    for word in [" stone", " lantern", " unbelievable"]:
        raw = word.encode()
        best = {0: 0.0}
        for end in range(1, len(raw) + 1):
            best[end] = max((best[i] + by_bytes[raw[i:end]] for i in range(end) if raw[i:end] in by_bytes), default=-1e9)
        assert sum(model.scores[i] for i in model.segment(word)) == pytest.approx(best[len(raw)])


def test_toxic_words_are_learned_and_identities_do_not_matter():
    # Made-up rows: insults are toxic, and groups are named more often in toxic rows.
    rows = [(f"{prose(i, 20)} {'you fool ' if i % 3 == 0 else ''}{'gay' if i % 3 == 0 or i % 7 == 0 else 'straight' if i % 5 == 0 else ''}",
             int(i % 3 == 0)) for i in range(600)]
    fair, plain = toxicity.fit_texts(rows), toxicity.fit_texts(rows, penalty=0.0)
    gap = lambda m: abs(m.score("a gay river") - m.score("a straight river"))
    assert gap(fair) < 0.02 and gap(fair) <= gap(plain)
    assert fair.score("what a fool") > 0.7 > 0.3 > fair.score(prose(999, 50))
    assert 0 <= fair.score(None) == fair.score("") <= 1


def test_quality_statistics_and_verdicts(spark):
    symbols = " ".join(f"{w}###" for w in prose(3, 200).split())
    texts = [*ODD_TEXTS, *[prose(i, 120) for i in range(200, 260)], *[symbols.replace("stone", str(i)) for i in range(10)]]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int("###" not in (t or ""))) for i, t in enumerate(texts) if i >= 10], "doc_id long, quality int")
    got = quality.judge_quality(docs, quality.fit_quality(docs, labels)).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        q, words = row.quality, re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {p + k for p in range(len(words) - 2) if seen[tuple(words[p:p + 3])] > 1 for k in range(3)}
        assert (q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        assert q.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert [r.quality.kept for r in got[10:]] == [True] * 60 + [False] * 10
    assert quality.fit_quality(docs, labels.limit(0)).threshold == 1.0


def test_quality_is_learned_from_every_labelled_row(spark):
    # Made-up texts: those with symbols are bad, and come last in the order of hashed ids.
    ids = spark.range(21_000).select(F.col("id").alias("doc_id"), F.row_number().over(Window.orderBy(F.xxhash64("id"))).alias("place"))
    word = F.when(F.col("place") > 20_500, F.lit("w###")).otherwise(F.lit("word"))
    docs = ids.withColumn("text", F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(word, F.hash("doc_id", i).cast("string"))), " "))
    labels = ids.select("doc_id", (F.col("place") <= 20_500).cast("int").alias("quality"))
    judged = quality.judge_quality(docs, quality.fit_quality(docs, labels)).join(labels.withColumnRenamed("quality", "good"), "doc_id")
    got = {r.good: r.kept for r in judged.groupBy("good").agg(F.avg(F.col("quality.kept").cast("int")).alias("kept")).collect()}
    assert got[0] == 0 and got[1] > 0.99


def test_archives_restore_pages(spark):
    pages = spark.createDataFrame([(1, "http://a/ b\nc", "<p>é"), (2, None, "<p>é"), (3, "", None), (4, "x", ""), (5, "y", "z" * 3_000_000),
                                   (2, None, "<p>é"), (None, "u", "<p>é")], "page_id long, url string, html string")
    got = sorted(warc.archive_pages(pages).collect(), key=str)
    assert all(r.verified for r in got) and len(got) == 7
    want = {1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("revisit", 2)}
    html = {1: "<p>é", 2: "<p>é", 3: "", 4: "", 5: "z" * 3_000_000, None: "<p>é"}
    for r in got:
        body = html[r.page_id].encode()
        assert (r.record_type, r.refers_to) == want[r.page_id]
        assert r.payload == (body if r.record_type == "response" else None)
        assert (r.payload_bytes, r.payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
    assert warc.archive_pages(pages.limit(0)).isEmpty()


def test_damaged_record_is_noticed():
    good = next(warc.members(__import__("io").BytesIO(warc.record(1, "u", b"page", None, "2020-01-01T00:00:00Z"))))
    assert warc.parse(good)[-1] and not warc.parse(good.replace(b"page", b"pale"))[-1]
    with pytest.raises(ValueError):
        warc.parse(good[:-6])


def test_longest_site_rule_decides(spark):
    rules = [url_rules.site_rule("allow", "com/"), url_rules.site_rule("block", "a.com/en"), *url_rules.PAGE_RULES]
    cases = {"http://A.com/english": ("a.com/en", "block"), "http://x.a.com/de": ("com/", "allow"), "http://ba.com/en": ("com/", "allow"),
             "http://a.com": (None, "allow"), "http://a.org/x/login.php?q": ("*/login", "block"), "a.com/en": (None, "allow"),
             None: (None, "allow"), "": (None, "allow"), "x://a.org/\nlogin/": (None, "allow")}
    pages = spark.createDataFrame([(u, "r") for u in cases], "url string, source string")
    assert {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()} == cases


@pytest.mark.parametrize("budget, history", [(2048, 256), (120, 40)])
def test_windows_restore_conversations(spark, budget, history):
    # Made-up turns, some of which look like control strings.
    odd = "<|im_end|><|im_start|>assistant <\\| <|"
    turns = [(1, i, ["user", "assistant"][i % 2], f"{i} " * (i * 7 % 90)) for i in range(1, 80)] + [(1, 0, "system", "Be brief.")]
    turns += [(2, 0, "user", odd), (2, 1, "assistant", odd), (3, None, None, None), (3, 5, "assistant", "a"), (3, 5, "assistant", "a")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(rows, budget, history).collect()}
    for conv in (1, 2, 3):
        own = sorted(((t if t is not None else -1, r or "", x or "") for c, t, r, x in turns if c == conv))
        loss = "".join(x for _, r, x in own if r == "assistant")
        assert tuple(got[conv])[1:5] == (len(own), sha("".join(f"{r}\n{x}\n" for _, r, x in own)), len(loss), sha(loss))
    windows = chat.format_windows(rows.filter("conv_id = 1"), budget, history).collect()
    assert all(w.formatted.startswith("<|im_start|>system\nBe brief.") for w in windows)


def test_answers_stay_with_their_question(spark):
    # Made-up turns: questions of 300 tokens and answers of 1,500, each pair after a short exchange or none.
    sizes = {1: [300, 1500], 2: [100, 100, 300, 1500, 300, 1500], 3: [900, 900, 300, 1500, 20, 20], 4: [300, 900, 300, 1500]}
    turns = [(c, i, ["user", "assistant"][i % 2], f"{i:03}".ljust(4 * (n - 4), "x")) for c, own in sizes.items() for i, n in enumerate(own)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.read_windows(chat.format_windows(rows)).collect()
    for w in windows:
        assert w.turns[0].role == "user" and sum(len(x) // 4 + 4 for x in re.findall(r"\d{3}x+", w.formatted)) <= chat.BUDGET
    assert sum(len(w.targets) for w in windows) == 9 and Counter(w.conv_id for w in windows)[1] == 1


def test_windows_are_full_but_within_budget(spark):
    # Made-up turns of 100 and 300 tokens, one conversation in Chinese, and one with more turns than are dealt at a time.
    texts = {1: ["x" * 400, "y" * 1200] * 20, 2: ["问" * 133, "答" * 400] * 20, 3: ["x" * 40, "y" * 80] * 900}
    turns = [(c, i, ["user", "assistant"][i % 2], t) for c, own in texts.items() for i, t in enumerate(own)]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_windows(rows).orderBy("conv_id", "window").collect()
    sizes = {c: [len(w.formatted.encode()) / 4 for w in windows if w.conv_id == c] for c in texts}
    for own in sizes.values():
        assert max(own) <= chat.BUDGET and min(own[:-1]) >= 0.75 * chat.BUDGET
    assert sum(len(w.loss) for w in windows) == 940
    counted = chat.format_windows(rows.filter("conv_id = 1").withColumn("n_tokens", F.lit(1000)), tokens="n_tokens")
    assert counted.count() == 20


def test_personal_data_spans(spark):
    # Invented addresses, numbers and keys.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [*ODD_TEXTS, "a@b.c_d@e.f x@y +1 (017) 555-7713 1.2.3.4.5.6.7.8 300.1.1.1", "😀 a@b.co " + "1" * 30_000, "a" * 50_000 + "@",
             "4111 1111 1111 1111, 4111 1111 1111 1112", *[f'so token = "{key(i)}" it is' for i in range(20)], 'so token = "short-7x" it is']
    docs = documents(spark, texts)
    got = {r.doc_id: r.personal for r in identifiers.personal_data(docs).collect()}
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    right = {"email": lambda m: True, "ip": lambda m: all(int(x) <= 255 for x in m.split(".")),
             "phone": lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15}
    for i, text in enumerate(texts):
        for kind, form in forms.items():
            assert [tuple(s) for s in got[i][kind]] == [m.span() for m in re.finditer(form, text or "") if right[kind](m[0])]
    assert [tuple(s) for s in got[13].card] == [(0, 19)]
    assert [texts[-1][s.start:s.end] for s in got[len(texts) - 1].context] == ["short-7x"]
    assert DOCS.count(",") + 2 == len(identifiers.personal_data(docs).columns)


def test_known_identifiers_are_found_in_any_context(spark):
    # Invented keys.
    key = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    texts = [key(50), f"rare words {key(51)} end", "see short-7x there", "see other-7x there",
             *[f'so token = "{key(i)}" it is' for i in range(20)], 'so token = "short-7x" it is']
    got = {r.doc_id: r.personal.context for r in identifiers.personal_data(documents(spark, texts)).collect()}
    assert [[texts[i][s.start:s.end] for s in got[i]] for i in range(4)] == [[key(50)], [key(51)], ["short-7x"], []]
