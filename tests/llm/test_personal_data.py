"""Base spans against plain regular expressions, and the weakly supervised rest. All data is made up."""

import hashlib
import random
import re

from picoseq.llm.personal_data import label_probabilities, mask_personal_data, personal_spans

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(x) <= 255 for x in value.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn(digits)
    return kind != "phone" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = []
    for order, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            if valid(kind, m[0]):
                found.append((m.start(), order, m.end(), kind))
    return sorted(found)


def test_base_spans_match_plain_search(spark):
    rng = random.Random(3)
    parts = ["a.b@c.example", "x@y", "@", ".", "1.2.3.4", "999.1.1.1", "0010.2.3.4.5.6.7.8", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (017) 555-7713", "+44 20 7946 0958", "+", "🙂", "é", " ", "\n", "a%b+c@d.e_f@g.h",
             "12345678901234567890123", "-", "7", "(", "a@b.c.@d.e", "q"]
    texts = [None, "", "a" * 50_000, "1" * 50_000, "1-" * 20_000, "a@" * 5_000, "1.1." * 5_000, "+1" * 3_000]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, base int")
    for row in personal_spans(docs).collect():
        base = [tuple(s) for s in row.base]
        assert base == plain_spans(texts[row.doc_id]), texts[row.doc_id]
        assert set(row.base) <= set(row.spans)


def test_votes_decide_on_credentials(spark):
    texts = [
        f'note {i} token = "{hashlib.sha1(str(i).encode()).hexdigest()}" end' for i in range(40)
    ] + [f'title {i}: "{"long-plain-heading-words"}" end' for i in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_spans(docs).collect():
        assert bool(row.spans) == (row.doc_id < 40)


def test_credentials_of_all_lengths_and_quotes_are_found(spark):
    def value(i, n):
        return "".join(hashlib.sha1(f"{i} {part}".encode()).hexdigest() for part in range(n))

    # Made-up credentials, the first kind as long as signed web tokens.
    forms = [lambda i: f'token: "{value(i, 4)}.{value(i, 5)}"', lambda i: f"secret = '{value(i, 1)}'", lambda i: f"api_key={value(i, 1)}"]
    texts = [f"note {i} {forms[i % 3](i)}. End" for i in range(60)]
    texts += [f"title {i}: {quote}long-plain-heading-words{quote} end" for i in range(20) for quote in ("'", '"', "")]
    texts.append("a=" * 30_000 + "=a." * 20_000 + "='" * 20_000 + "=" + "1" * 50_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_spans(docs).filter("doc_id < 120").collect():
        found = [texts[row.doc_id][s.start : s.end] for s in row.spans]
        assert len(found) == (row.doc_id < 60), texts[row.doc_id]
        assert all(forms[row.doc_id % 3](row.doc_id).strip("\"'").endswith(f) for f in found)


def test_reliable_labelers_outvote_a_noisy_one():
    share = label_probabilities({("for", "for", "for"): 40, ("for", "for", "against"): 40, ("against", "against", "for"): 45, ("against", "against", "against"): 45})
    assert share["for", "for", "against"] > 0.9 > 0.1 > share["against", "against", "for"]


def test_masking_keeps_columns_and_other_text(spark):
    rows = [(1, "🙂 mail a@b.example, or +1 (017) 555-7713.", "s", 4), (2, None, None, 5), (3, "plain", "t", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string, base int")
    out = mask_personal_data(docs)
    assert out.columns == docs.columns
    assert sorted(map(tuple, out.collect())) == [(1, "🙂 mail <email>, or <phone>.", "s", 4), rows[1], rows[2]]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert personal_spans(docs).collect() == []
    assert mask_personal_data(docs).collect() == []


def test_long_texts_are_masked_to_the_end(spark, tmp_path):
    # Many more spans than are walked at once. The credentials are made up.
    lines = [f'note {i} é token = "tk{i}abcdefghijklmnopq" and mail{i}@a.example 🙂' for i in range(700)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, None), (3, "")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/docs")
    masked = {r.doc_id: r.text for r in mask_personal_data(spark.read.parquet(f"{tmp_path}/docs")).collect()}
    want = "\n".join(f'note {i} é token = "<secret>" and <email> 🙂' for i in range(700))
    assert masked == {1: want, 2: None, 3: ""}
