"""All credentials here are made up for the tests."""

import hashlib
import re

from marquee.llm import secrets

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")


def base_spans(text):
    found = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [x[2] for x in sorted(found)]


TEXTS = [
    None, "", "no secret here", "password=abcdefgh", "PassWord : 'abc' token:tooshor password: token:abcdefghijk",
    "token=" + "0f" * 20 + " and é😀 api_key=\"" + "Zz9+" * 5 + "\"", "AKIA" + "B" * 11 + " AKIA" + "C7" * 6 + "x AKIAAKIA" + "D" * 9,
    "secret=secret=abcdefgh12345678", "0123456789abcdef" * 2 + "g" + "f" * 31, "token" + " " * 900 + "= abcdefghi",
    "\n".join(f"password=made-up-{i:04d}" for i in range(500)), "apikey=abcdefgh", "a" * 100_000 + " token=aaaaaaaa",
]


def test_strong_forms_match_a_plain_scan(make_docs):
    rows = [*enumerate(TEXTS), *((100 + i, t) for i, t in enumerate(TEXTS)), (None, TEXTS[3])]
    got = secrets.find_secrets(make_docs(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is not None:
            want = base_spans(TEXTS[r.doc_id % 100] or "")
            assert r.spans.split(",") == (want or [""]), r.doc_id
            assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
            assert [r.n_assign, r.n_access, r.n_hex] == [sum(x.startswith(k) for x in want) for k in ("assign", "access", "hex")]


def test_weak_parts_are_reported_only_together(make_docs):
    access, key, url = "AKIA" + "Q2" * 8, "wJalr0XUtnFEMI7K7MDENGbPxRfiCYzz", "https://store.example.org/v1"
    rows = [(1, f"id {access} key {key} at {url}"), (2, f"only {key} at {url}"), (3, f"{access} at {url}"),
            (4, f"{access} {'far ' * 100} {key}"), (5, f"{key} {'x ' * 140}{access}"), (6, f"login: someone {key}")]
    got = {r.doc_id: [x.split(":")[0] for x in r.spans.split(",")] for r in secrets.find_secrets(make_docs(rows)).collect()}
    assert got == {1: ["access", "key", "endpoint"], 2: [""], 3: ["access"], 4: ["access"], 5: ["key", "access"], 6: ["key"]}


def test_endpoint_beside_a_login_and_a_password(make_docs):
    rows = [(1, "https://host.example login=admin password=Hunter2pass"), (2, "https://host.example password=Hunter2pass")]
    got = {r.doc_id: [x.split(":")[0] for x in r.spans.split(",")] for r in secrets.find_secrets(make_docs(rows)).collect()}
    assert got == {1: ["endpoint", "assign"], 2: ["assign"]}


def test_parts_right_after_a_long_one(make_docs):
    long_value, key = "aB3d" * 500, "wJalr0XUtnFEMI7K7MDENGbPxRfiCYzz"
    rows = [(1, f"login=someone {long_value} https://host.example login=someone"), (2, f"login={long_value} {key}")]
    got = {r.doc_id: r.spans.split(",")[-1].split(":")[0] for r in secrets.find_secrets(make_docs(rows)).collect()}
    assert got == {1: "endpoint", 2: "key"}


def test_empty_table(make_docs):
    assert secrets.find_secrets(make_docs([])).count() == 0
