"""Rules on single rows against plain Python versions."""

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

from jobscope.llm.chat import format_conversations, formatted_text, learned_text, read_turns
from jobscope.llm.personal import KINDS, find_personal, learn_reliabilities, learn_spans, listed_spans, masked_text
from jobscope.llm.quality import judge_texts
from jobscope.llm.weblists import judge_urls

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_spans(text):
    found = []
    for k, kind in enumerate(KINDS):
        # The search in runs of 60,000 equal characters is quadratic in plain Python.
        if len(text) > 50_000:
            continue
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            ok = {
                "email": lambda: True,
                "ip": lambda: all(int(p) <= 255 for p in m[0].split(".")),
                "card": lambda: 12 <= len(digits) <= 19 and luhn(digits),
                "phone": lambda: 9 <= len(digits) <= 15,
            }
            if ok[kind]():
                found.append((m.start(), k, m.end()))
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_plain_personal_data(odd_docs, documents, no_docs):
    rows = documents.select("doc_id", "text").union(odd_docs.select("doc_id", "text"))
    classifier = learn_spans(rows)
    found = find_personal(rows.withColumn("spans", F.lit(1)), classifier)
    for row in found.select("text", listed_spans("plain").alias("plain"), "spans", "plain").toDF("text", "listed", "spans", "plain").collect():
        if row["text"] is None or len(row["text"]) <= 50_000:
            assert row["listed"] == plain_spans(row["text"] or "")
        assert {tuple(s) for s in row["plain"]} <= {tuple(s) for s in row["spans"]}
    assert find_personal(no_docs, learn_spans(no_docs)).count() == 0


def test_masks_replace_personal_data(spark):
    rows = spark.createDataFrame([("ask bob@example.com at 10.0.0.1 now",), ("nothing here",), (None,)], "text string")
    found = find_personal(rows, learn_spans(rows))
    assert [r[0] for r in found.select(masked_text(F.col("text"), F.col("spans"))).collect()] == [
        "ask <email> at <ip> now", "nothing here", None,
    ]


def test_classifier_adds_what_labelers_support(spark):
    # Made up: addresses and numbers in unusual forms, and others that only look alike.
    real, alike = [], []
    for i in range(10, 40):
        real += [
            ("email", "Please write to ", f"anna{i} [at] example [dot] org", " soon."),
            ("ip", "The server has address ", f"10[.]0[.]0[.]{i}", " today."),
            ("ip", "Connect to host ", f"2001:db8::{i}:1", " today."),
            ("card", "He paid by credit card ", "4111.1111.1111.1111", f" on day {i}."),
            ("phone", "Call me by phone: ", f"(030) 1234 567{i}", " at night."),
        ]
        alike += [
            ("Look ", f"{i} [at] 5 . {i}", " there."),
            ("Chapter ", f"900[.]{i}[.]300[.]4", " of it."),
            ("Part number ", f"9{i}0.1111.1111.1112", " of it."),
            ("Rows ", f"{i} 3000 4000", " of it."),
        ]
    rows = [(before + value + after, f"{kind}:{len(before)}:{len(before + value)}") for kind, before, value, after in real]
    rows += [("".join(parts), "") for parts in alike]
    docs = spark.createDataFrame(rows, "text string, want string")
    found = find_personal(docs, learn_spans(docs)).select("text", "want", F.size("plain").alias("n"), listed_spans("spans").alias("found"))
    assert [tuple(r) for r in found.where("found != want OR n > 0").collect()] == []


def test_labelers_that_agree_are_trusted():
    # The third labeler votes at random.
    counts = [((1, 1, 1), 40), ((1, 1, 0), 40), ((0, 0, 1), 45), ((0, 0, 0), 45), ((1, 0, 0), 3), ((0, 1, 1), 3)]
    belief = learn_reliabilities(counts)
    assert min(belief[:2]) > 0.9 and max(belief[2:4]) < 0.1


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_quality_measures(odd_docs, documents, no_docs):
    rows = documents.select("text").union(odd_docs.select("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    for row in judge_texts(rows).collect():
        assert tuple(row[n] for n in names) == measures(row["text"] or "")
        assert not (row["kept"] and row["base_failed"])
    assert judge_texts(no_docs).count() == 0


def test_page_furniture_is_removed(spark):
    # Made-up page: menu, text and footer.
    body = "\n".join(f"Sentence {i} {i + 10} goes on{i} for{i} some time {i + 20} and ends{i} here." for i in range(8))
    page = f"Home | News | Sport\n{body}\nAll rights reserved"
    menu = "\n".join(f"Home | Part {i} | Back | Next | Last" for i in range(20))
    rows = judge_texts(spark.createDataFrame([(page,), (menu,)], "text string")).collect()
    assert (rows[0]["clean_text"], rows[0]["kept"]) == (body, True)
    assert rows[1]["kept"] is False


def test_long_lines_of_text_stay(spark):
    # Made-up texts of one line each: quotations, and phrases that menus have too.
    filler = " ".join(f"word{i} and{i}" for i in range(30))
    texts = [
        f"Il a dit « oui » puis « non » avant de partir, {filler}.",
        f"Er sagte »ja«, sie sagte »nein«, {filler}.",
        f"You can sign up at the town hall, whose privacy policy is on the wall, {filler}.",
        f"The list has • one long entry {filler} • and another one.",
    ]
    rows = judge_texts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [(r["clean_text"], r["kept"]) for r in rows] == [(t, True) for t in texts]


def test_lines_of_any_language(spark):
    # Made-up pages: text in several scripts between footers.
    filler = " ".join(f"word{i} and{i}" for i in range(30))
    bodies = ["这是一个完整的句子。", "これは文です。", "यह एक वाक्य है।", "هل هذا سؤال؟", "他说「好」", "没有句号但是仍然是一行很长的文字"]
    footers = ["Alle Rechte vorbehalten", "© 2020 Todos los derechos reservados.", "Politique de confidentialité | Mentions légales", "版权所有 2020。", "菜单"]
    text = "\n".join([filler, *bodies, *footers])
    assert judge_texts(spark.createDataFrame([(text,)], "text string")).first()["clean_text"].split("\n") == [filler, *bodies]


def test_url_rules(spark):
    rules = [
        ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/e", "allow"), ("Example.ORG", "/es/", "allow"),
        ("com", "/de/", "block"), ("a.com", None, "allow"), (None, "/", "block"), ("", "/", "block"),
    ]
    urls = [
        "http://www.Example.org/es/1?x", "https://example.org/en", "http://org/", "http://notexample.org/es/", "ftp://x.com/de/a#b",
        "http://b.a.com/de/", "http://com", "http://sexample.org", "no address", "", None, "http:///es/", "http://" + "a." * 5000 + "org/x",
        "http://x.com/de", "http://x.com/de/\nnext://y.org/",
    ]
    known = {(h.lower(), p or ""): "" for h, p, _ in rules if h}
    for host, path, action in rules:
        if host:
            known[host.lower(), path or ""] = max(known[host.lower(), path or ""], action)
    pages = spark.createDataFrame([(i % 12, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, action string"), default="method").collect()
    want = Counter()
    for i, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), h + p, a) for (h, p), a in known.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "method"))
        want[i % 12, host, path, best[2], best[3]] += 1
    assert Counter(map(tuple, found)) == want
    # The rows of a shuffled table come in another order each time that they are read.
    shuffled = judge_urls(pages.repartition(7), spark.createDataFrame(rules, "host string, path string, action string"), default="method")
    assert Counter(map(tuple, shuffled.collect())) == want
    none = judge_urls(pages, spark.createDataFrame([], "host string, path string, action string"))
    assert {(r["rule"], r["verdict"]) for r in none.collect()} == {(None, "allow")}


def test_chat_round_trip(spark, odd_texts):
    # Made-up turns: every odd text is said by both sides.
    texts = list(odd_texts.values())
    rows = [(i, turn, role, text, 0) for i, text in enumerate(texts) for turn, role in enumerate(["user", "assistant"])]
    rows += [(100, None, None, "first", 0), (100, 1, "assistant", "<|turn|>", 0), (100, 1, "assistant", "<|turn|>", 0), (None, 0, "user", "x", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, segments int")
    done = format_conversations(turns).select(
        "conv_id", "n_turns", "in_order", learned_text("segments").alias("learned"),
        F.transform(read_turns(formatted_text("segments")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"])).alias("said"),
    )
    found = {r["conv_id"]: r for r in done.collect()}
    for i, text in enumerate(texts):
        assert found[i]["said"] == [f"user\n{text or ''}", f"assistant\n{text or ''}"]
        assert (found[i]["learned"], found[i]["n_turns"], found[i]["in_order"]) == (text or "", 2, True)
    assert found[100]["said"] == ["\nfirst", "assistant\n<|turn|>", "assistant\n<|turn|>"]
    assert found[100]["in_order"] is False and found[None]["in_order"] is True
    assert format_conversations(turns.limit(0)).count() == 0
