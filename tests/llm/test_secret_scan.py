"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import time

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.support import arrow_table
from tillcast.llm.assignments import ASSIGNMENT_SIGN
from tillcast.llm.queries import secret_findings
from tillcast.llm.secret_scan import find_secrets, redact_secrets, find_secret_spans
from tillcast.llm.tables import SCHEMAS

HEX = "0123456789abcdef"
FRAGMENTS = [
    *"\"' :=\n\\é+$(){}<>",
    "token",
    "API_KEY",
    "toKen",
    "AKIA",
    "Q" * 7,
    HEX[3:11],
]


def found(text):
    return [
        (span.kind, text[span.start : span.end]) for span in find_secret_spans(text)
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_pattern_spans_are_leftmost_matches_meeting_min_length(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", m.span(2), 12)
        for m in re.finditer(assign_pattern, text, re.A | re.I)
    ]
    matches += [("access", m.span(), 18) for m in re.finditer("AKIA[A-Z0-9]+", text)]
    matches += [("hex", m.span(), 16) for m in re.finditer("[0-9a-f]+", text)]
    expected = [
        (kind, start, end)
        for kind, (start, end), min_length in matches
        if end - start >= min_length
    ]
    spans = [
        span[:3]
        for span in find_secret_spans(text)
        if span.kind in ("assign", "access", "hex")
    ]
    assert spans == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    "source",
    [
        'db_pass = "t0p!Sec"',
        "clientSecret: t0p!Sec",
        '{"signing-key": "t0p!Sec", "user": "somebody1"}',
        "export DB_PASSWORD=t0p!Sec",
        "run --auth-token=t0p!Sec --verbose",
        'pwd := "t0p!Sec"',
        "$conf['passphrase'] => 't0p!Sec';",
        'private_key: bytes = b"t0p!Sec"',
        '#define WIFI_PASS "t0p!Sec"',
        "<db><password>t0p!Sec</password></db>",
        'pwd = os.environ.get("DB_PASSWORD_1", "t0p!Sec")',
        'password = os.getenv("DB_PASSWORD_1") or "t0p!Sec"',
        'secret = decode("t0p!Sec")',
        'url = "https://example.org/?user=me&pwd=t0p!Sec&page=2"',
        "DATABASE_URL=postgres://app:t0p!Sec@db.invalid:5432/shop",
        "FROM base\nENV DB_PASSWORD t0p!Sec",
        'String dbPassword =\n    "t0p!Sec";',
        'source.setPassword("t0p!Sec");',
        'reader.option("user", "somebody1").option("db.password", "t0p!Sec")',
        "define('DB_PASSWORD', 't0p!Sec');",
        "env:\n  - name: DB_PASSWORD\n    value: t0p!Sec\n  - name: HOST\n    value: node-17",
        '<add key="MailServerPassword" value="t0p!Sec"/>',
        "<property><name>store.secret.key</name><value>t0p!Sec</value></property>",
    ],
)
def test_detects_literal_by_key_name_across_syntaxes(source):
    assert found(source) == [("literal", "t0p!Sec")]
    assert re.search(ASSIGNMENT_SIGN, source)


@pytest.mark.parametrize(
    "source",
    ['signing_key = """{}"""\nport = 80', "tls:\n  private_key: |\n    {}\n  port: 80"],
)
def test_detects_entire_multiline_literal(source):
    secret = "BEGIN KEY\n    bWFkZSB1cA9\n    END KEY"
    assert found(source.format(secret)) == [("literal", secret)]


@pytest.mark.parametrize(
    "source",
    [
        'a = "Xk29!"\nb = a\nc = "Lm#41"\nmaster_key = b + c',
        'A=Xk29!\nB="Lm#41"\nAUTH="${A}$B"',
        'part = "old value 7"\npart = "Xk29!"\npart += "Lm#41"\npwd = f"{part}"',
        'db.pwd=${both}\nboth="${left}${right}${db.pwd}"\nleft=Xk29!\nright=Lm#41',
        'a = "Xk29!"\nb = "Lm#41"\nsource.setPassword(a + b)',
        'a = "Xk29!"\nb = "Lm#41"\nconnect("host=db password=" + a + b)',
        "A=Xk29!\nB=Lm#41\nDB_URL=mysql://app:${A}${B}@db.invalid",
    ],
)
def test_detects_secrets_via_constant_propagation(source):
    assert found(source) == [("propagated", "Xk29!"), ("propagated", "Lm#41")]


@pytest.mark.parametrize(
    "source",
    [
        'colour = "t0p!Sec"',
        'password_file = "/etc/p4ss"',
        'password = "<yours>"',
        'password = "${FROM_VAULT_1}"',
        'if pwd == "t0p!Sec"',
        'api_key = "your api key goes here"',
        "DB_PASSWORD=CHANGE_ME",
        '{"password": "Enter your password", "wrong_password": "Please try again"}',
        'connect("host=db password=" + typed, "for 30 s")',
        'tokenizer = "words-v2"',
        'password_error = "Please try again"',
        "Here is the secret: patience, and it's free.",
        "source.setPassword(typed2)",
        'pwd = later\nlater = "t0p!Sec"',
        "- name: PASSWORD_FILE\n  value: /run/p4ss",
        "see https://example.org:8080/a@b or mysql://app:${FROM_VAULT}@db.invalid",
    ],
)
def test_ignores_non_secret_assignments(source):
    assert found(source) == []


@pytest.mark.parametrize(
    "source, secret",
    [
        ('passphrase = "{}"', "correct horse battery staple"),
        ("DB_PASSWORD={}", "Yourk3y!9z"),
        ("DB_PASSWORD={}", "plainword"),
        ("pwd={}", "Ab3xY9!k&Lm2Qrs"),
        ("OPTS=--define=db.pwd={} --quiet", "t0p!Sec"),
        ("note: 'tis said that pwd = '{}'", "t0p!Sec"),
        ('pwd = "{}"', "plain words " * 100_000 + "Zq9!x7"),
        ('credentials = """{}"""', "".join(f"k{n}=v{n}\n" for n in range(10_000))),
        (
            "secret: |\n  {}\nport: 80",
            "\n\n  ".join(f"k{n}: v{n}" for n in range(10_000)),
        ),
        ("pwd={} next", "k=v&" * 10_000),
    ],
    ids=lambda text: text[:20],
)
def test_detects_entire_value_regardless_of_content(source, secret):
    assert found(source.format(secret)) == [("literal", secret)]


def test_detects_concatenated_literals_ending_in_equals_sign():
    parts = ["bWFkZQ1=", "dXA2=", "Zm9y3="]
    assert found('pwd = "{}" "{}" + "{}"'.format(*parts)) == [
        ("literal", p) for p in parts
    ]


@pytest.mark.parametrize(
    "unit",
    [
        *[
            "a=",
            'a="',
            "a = a + a\npwd = a\n",
            "<a> ",
            "x",
            "k=f(",
            "a: [",
            "://a:",
            " a: |\n",
        ],
        *[
            "secret=",
            "?pwd=",
            "key:value:",
            "pwd=b + ",
            "a= +b + ",
            '"pwd=" + ',
            'a="x" + ',
        ],
    ],
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    find_secret_spans('a = "t0p!Sec"\n' + unit * 20_000)
    assert time.process_time() - start_time < 10


def test_every_row_is_fully_scanned_and_redacted_in_place(spark):
    prefix = prose(1, 200_000) + " 😀 "
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f'{prefix}token = "{HEX}XY" end'),
        (20, HEX),
        (20, HEX),
    ]
    docs = documents(spark, rows, "spans")
    spans = [
        (row.doc_id, *span[:3])
        for row in find_secrets(docs).collect()
        for span in row.spans
    ]
    start = len(prefix) + 9
    assert sorted(spans, key=str) == [
        *[(20, "hex", 0, 16)] * 2,
        (None, "assign", start, start + 18),
        (None, "hex", start, start + 16),
    ]
    redacted_df = redact_secrets(docs)
    expected = [*enumerate(EDGE_CASE_TEXTS), (None, f'{prefix}token = "[SECRET]" end')]
    expected += [(20, "[SECRET]")] * 2
    assert sorted(map(tuple, redacted_df.collect()), key=str) == sorted(
        [(*row, "mine") for row in expected], key=str
    )
    assert find_secrets(redacted_df).where("size(spans) > 0").isEmpty()
    empty_df = documents(spark, [])
    assert find_secrets(empty_df).collect() == redact_secrets(empty_df).collect() == []


def test_report_lists_all_spans_and_hashes_pattern_matches(spark, tmp_path):
    rows = [(1, f"token={HEX} AKIA{'Q' * 14} pwd='t0p!Sec'"), (2, None)]
    pq.write_table(
        arrow_table(SCHEMAS["documents"], rows), tmp_path / "documents.parquet"
    )
    report = collect_by_id(secret_findings(spark, str(tmp_path)))
    hits = "assign:0:22,hex:6:22,access:23:41"
    digest = hashlib.sha256(hits.encode()).hexdigest()
    assert tuple(report[1]) == (1, 1, 1, 1, digest, hits + ",literal:47:54")
    assert tuple(report[2]) == (2, 0, 0, 0, hashlib.sha256().hexdigest(), "")


def test_report_lists_full_matches_sorted_by_start_offset(spark, tmp_path):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (re.compile(assign_pattern, re.A | re.I), 2, 12),
        "access": (re.compile("AKIA[A-Z0-9]+"), 0, 18),
        "hex": (re.compile("[0-9a-f]+"), 0, 16),
    }
    rng = random.Random(1)
    parts = [*FRAGMENTS, HEX, "Secret=", "apikey: ", "😀", "\0", "ſecret="]
    texts = ["".join(rng.choices(parts, k=300)) if n % 9 else None for n in range(1500)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, f"{HEX}apikey={HEX}"]))
    pq.write_table(
        arrow_table(SCHEMAS["documents"], rows), tmp_path / "documents.parquet"
    )
    report = collect_by_id(secret_findings(spark, str(tmp_path)))
    for doc_id, text in rows:
        hits = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in pattern.finditer(text or "")
            if len(match[group]) >= min_length
        ]
        serialized = ",".join(
            "{}:{}:{}".format(*hit) for hit in sorted(hits, key=lambda hit: hit[1])
        )
        counts = [sum(hit[0] == kind for hit in hits) for kind in rules]
        assert list(report[doc_id][1:5]) == [
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
        ]
