"""All personal data and credentials in these texts are made up for the tests."""

import base64
import hashlib
import re
import zlib
from urllib.parse import quote

import pytest

from dugout.llm import personal_data, secret_scan

TEXTS = [
    None,
    "",
    "write to ann.b@mail.example.com, or a@b.c@d.e and x_y@zz or é@example.org",
    "hosts 10.0.0.1 and 256.1.1.1, 1.2.3.4.5.6.7.8, 0010.2.3.255",
    "cards 4111 1111 1111 1111, 4111111111111112 and 4111111111111111 4111111111111111",
    "call +1 (017) 555-7713 190.137.223.204 or +44 20 7946 0958; +12",
    "ünïcode before bob@example.com\nand after",
    "7" * 30_000 + " a@" + "b." * 9000,
]
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def strict_spans(text):
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == "email"
                or (kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")))
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, m.start(), m.end()


def test_strict_personal_data_is_what_the_patterns_say(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    for row in personal_data.with_personal_data(docs).collect():
        found = [(s.kind, s.start, s.end) for kind in personal_data.KINDS for s in row.personal[kind].strict]
        assert found == list(strict_spans(TEXTS[row.doc_id]))


def test_redaction_replaces_spans_only(spark):
    docs = spark.createDataFrame([(1, TEXTS[5], "a"), (2, "clean text, order 12345", "b"), (3, None, "c"), (4, "bob (at) example (dot) com", "d")], "doc_id long, text string, personal string")
    found = {r.doc_id: r.text for r in personal_data.redact(docs.drop("personal")).collect()}
    assert found == {1: "call [PHONE] [IP] or [PHONE]; +12", 2: "clean text, order 12345", 3: None, 4: "[EMAIL]"}


def test_national_numbers_and_short_addresses_are_redacted(spark):
    texts = {
        "Siège : 01 42 68 53 00, merci": "Siège : [PHONE], merci",
        "Büro 030 1234567 oder 0171/2345678": "Büro [PHONE] oder [PHONE]",
        "office (020) 7946 0958 or 020 7946 0958": "office [PHONE] or [PHONE]",
        "teléfono 91 234 56 78 y móvil 612 345 678.": "teléfono [PHONE] y móvil [PHONE].",
        "from 2001:db8::1, fe80::1ff:fe23:4567:890a and node 2a00:1450::": "from [IP], [IP] and node [IP]",
        "on 01.02.2024, 2024-05-17 and 1999-2004, 1 000 000 of 3.1415926": None,
        "call from 2024-05-17 on; order 01 42 68 53 00": None,
        "std::abs, abc::def, a::b, 12:30:45 and 10 20 30 40 50": None,
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert [found[i] for i in range(len(texts))] == [new or old for old, new in texts.items()]


def test_trees_tell_examples_apart():
    trees, limits = personal_data.judge()
    for *row, label in personal_data.LABELLED:
        assert (trees.scores(personal_data.np.array([row], float))[0] >= limits[row[0]]) == bool(label)


SECRET = 'token = "cb1a9fee807a05366fcb8b6c95c7c565ede51a72"'


@pytest.mark.parametrize(
    "hidden",
    [
        quote(SECRET, safe=""),
        quote(quote(SECRET, safe=""), safe=""),
        "".join(f"\\u{ord(c):04x}" for c in SECRET),
        base64.b64encode(SECRET.encode()).decode(),
        base64.b64encode(zlib.compress(SECRET.encode())).decode(),
        base64.b64encode(base64.b64encode(quote(SECRET).encode())).decode(),
    ],
)
def test_secrets_in_layers_map_to_the_code_that_holds_them(hidden):
    text = f"before é {hidden} after"
    found = [(kind, text[start:end]) for kind, start, end, plain in secret_scan.find(text) if kind == "assign" and not plain]
    assert len(found) == 1 and found[0][1] in hidden


@pytest.mark.parametrize("pack", [lambda s: s, zlib.compress, lambda s: base64.b64encode(quote(s).encode())])
def test_each_copy_of_an_encoded_secret_is_found(pack):
    hidden = base64.b64encode(pack(SECRET.encode())).decode()
    text = f"first {hidden} then %41 {hidden}, {hidden}"
    found = [text[start:end] for kind, start, end, _ in secret_scan.find(text) if kind == "assign"]
    assert found == [hidden] * 3


@pytest.mark.parametrize("pack", [lambda s: s, zlib.compress])
@pytest.mark.parametrize(("before", "after", "end"), [("mail:\n\n", "\n\nbye", "\n"), ("-----BEGIN CERTIFICATE-----\n", "\n-----END CERTIFICATE-----", "\r\n"), ("see ", "\nthen more", "\n  ")])
def test_a_secret_in_wrapped_base64_is_found_whole(pack, before, after, end):
    noise = "".join(hashlib.sha256(bytes([i])).hexdigest().translate(str.maketrans("abcdef", "ghijkl")) for i in range(4))
    code = base64.b64encode(pack(f"é {noise[:37]} ü {SECRET} {noise} é".encode())).decode()
    hidden = end.join(re.findall(".{1,76}", code))
    text = before + hidden + after
    found = [text[start:stop] for kind, start, stop, _ in secret_scan.find(text) if kind == "assign"]
    assert len(found) == 1 and hidden in found[0]


def test_wrapped_base64_after_a_plain_match_is_found():
    code = base64.b64encode(f"{'x ' * 40}{SECRET}".encode()).decode()
    first, rest = code[:76], "\n".join(re.findall(".{1,76}", code[76:]))
    text = f"secret: {first}\n{rest}\n"
    assert [text[s:e] for kind, s, e, _ in secret_scan.find(text) if kind == "assign"] == [f"secret: {first}", rest]


def test_plain_secrets(spark):
    rows = [(1, f"x {SECRET} AKIA{'A1' * 8} {'0' * 15} PassWord: short"), (1, None), (None, "ſecret=abcdefghijklmnop")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kinds = [[(s.kind, s.start, s.end, s.plain) for s in r.secrets] for r in found]
    assert kinds == [[("assign", 2, 51, True), ("hex", 11, 51, True), ("access", 53, 73, True)], [], []]


def test_layers_that_decode_to_themselves_end():
    assert secret_scan.find("%25" * 50 + " %41%41") == []


def test_digest_is_of_the_listed_spans(spark):
    from dugout.llm.spans import digest, listed
    from pyspark.sql import functions as F

    spans = F.array(F.struct(F.lit("ip").alias("kind"), F.lit(3).alias("start"), F.lit(9).alias("end")))
    row = spark.range(1).select(listed(spans).alias("a"), digest(spans).alias("b")).first()
    assert row.a == "ip:3:9" and row.b == hashlib.sha256(b"ip:3:9").hexdigest()


@pytest.mark.parametrize("text", ["%" + "25" * 20_000, "&" + "#38;" * 10_000, "%26#37;" + "26#37;" * 10_000, "\\" + "u005c" * 10_000, "\\x5c" * 10_000])
def test_texts_escaped_many_times_are_one_layer(text):
    hidden = "AKIA" + "Q" * 16  # made up for the test
    assert (len(text) + 1, len(text) + 21) in {(start, end) for kind, start, end, _ in secret_scan.find(f"{text} {hidden}") if kind == "access"}


def test_a_secret_escaped_many_times_is_found():
    hidden = "%" + "25" * 3_000 + "41KIA" + "Q" * 16  # made up for the test
    assert ("access", 0, len(hidden), False) in secret_scan.find(hidden)


def test_data_that_inflates_beyond_a_piece_is_searched_to_its_end(monkeypatch):
    monkeypatch.setattr(secret_scan, "PIECE", 10_000)
    monkeypatch.setattr(secret_scan, "OVERLAP", 100)
    hidden = "AKIA" + "Q" * 16  # made up for the test
    for place in (5, 9_990, 10_000, 54_321, 99_000):
        data = ("é x " * 20_000).encode()
        packed = base64.b64encode(zlib.compress(data[: place // 5 * 5] + hidden.encode() + b" " + data[place // 5 * 5 :])).decode()
        found = [(start, end) for kind, start, end, _ in secret_scan.find(f"a {packed} b") if kind == "access"]
        assert len(found) == 1 and found[0][0] == 2 and found[0][1] >= 2 + len(packed.rstrip("="))
