"""Tests for secret scanning. All credentials are fake."""

import hashlib
import random
import re

import pytest

from acreline.llm.queries import secret_findings
from acreline.llm.secret_scan import PATTERN_KINDS, find_secrets, scan_secrets
from tests.llm.support import TEXT_SCHEMA, create_df, sorted_rows, with_extra_columns


def extract_secret_matches(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end, _, _ in find_secrets(text)]


@pytest.mark.parametrize(
    "source",
    [
        'db_password = "{}"',
        "DB_PASSWORD: str = '{}'",
        "const clientSecret = `{}`;",
        'apiKey := "{}"',
        '{{"user": "bob", "auth_token": "{}"}}',
        "database:\n  pass: {}  # rotate",
        "export AWS_SECRET_ACCESS_KEY={}",
        "mysql --password={} db",
        "settings['SECRET_KEY'] = b'{}'",
        "define('DB_PASSWORD', '{}');",
        "array('pwd' => '{}')",
        'url = "Server=db;User=bob;Pwd={};"',
        "<password>{}</password>",
        '<add key="ApiKey" value="{}"/>',
        "- name: DB_PASSWORD\n  value: {}",
        'connect(host="db", password="""{}""")',
        'user, password = "Admin-17", "{}"',
        'const [token, user] = ["{}", "administrator"];',
        '    host, password="{}", user="administrator"',
        '#define WIFI_PASSWORD "{}"',
        "FROM base\nENV DB_PASSWORD {}",
        'source.setPassword("{}");',
        'options.setProperty("db.password", "{}");',
        'engine = "postgresql://bob:{}@db.invalid/shop"',
        "cache: redis://:{}@db.invalid",
        'password = SecretStr("{}")',
        'secret = str(base64.b64decode("{}"))',
        'signingKey := []byte("{}")',
        'let token = String::from("{}");',
        'pwd = os.environ.get("PW", "{}")',
        'chosen = os.getenv("DB_PASSWORD", "{}")',
        'password = os.getenv("DB_PASSWORD", "{}")',
        'password = os.getenv("PW") or "{}"',
        "const auth = process.env.T || '{}';",
        'DB_PASSWORD="${{PW:-{}}}"',
        "login --user bob --password {} --fast",
        "database:\n  password: >-\n    {}\n  user: bob",
        "settings: |\n  DB_PASS={}\n  PORT=1\n",
        'const token =\n  "{}";',
        'TOKEN = (\n    "{}"\n)\n"Says who we are."',
    ],
)
def test_detects_literal_assigned_to_sensitive_name_across_syntaxes(source):
    assert extract_secret_matches(source.format("Zq7!fake")) == [
        ("literal", "Zq7!fake")
    ]


@pytest.mark.parametrize(
    "value",
    ["%Xk29vLq!8mZt4", "Xk29{vLq}8mZt4!a", "Xk2$9vLq8mZt4&aa", "Xk2$VLQ9!(8m;Zt4"],
)
@pytest.mark.parametrize(
    "source",
    ['db_password = "{}"', "DB_PASSWORD={}\nPORT=1", "  password: {}  # rotate"],
)
def test_detects_password_containing_punctuation(source, value):
    assert extract_secret_matches(source.format(value)) == [("literal", value)]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ('a = "Zq7!fake"\nb = a\nself.password = b', [("propagated", "Zq7!fake")]),
        (
            'head = "Zq7!"\ntoken = head + "fake99"',
            [("propagated", "Zq7!"), ("literal", "fake99")],
        ),
        (
            'x = "Zq7!"\nx += "fake"\nsecret = x',
            [("propagated", "Zq7!"), ("propagated", "fake")],
        ),
        ('RAW=Zq7!fake\nPASSWORD="${RAW}"', [("propagated", "Zq7!fake")]),
        (
            'def go():\n    login(password=LATER)\nLATER = "Zq7!fake"',
            [("propagated", "Zq7!fake")],
        ),
        (
            'a = "Old!fake1"\na = "Zq7!fake"\npassword = a\na = "New!fake2"',
            [("propagated", "Zq7!fake")],
        ),
        (
            'pw = "Zq7!fake"\nurl = f"mysql://bob:{pw}@db.invalid"',
            [("propagated", "Zq7!fake")],
        ),
        (
            'raw = "Zq7!fake"\nclient.setApiKey(new String(raw))',
            [("propagated", "Zq7!fake")],
        ),
        (
            'a = ("Zq7!"\n     "fake")\nsecret = a',
            [("propagated", "Zq7!"), ("propagated", "fake")],
        ),
        ("a = b\nb = a\npassword = a", []),
    ],
)
def test_propagates_constants_to_sensitive_name(source, expected):
    assert extract_secret_matches(source) == expected


@pytest.mark.parametrize(
    "source",
    [
        'greeting = "Zq7!fake"',
        'password_file = "/etc/Zq7!"',
        'if password == "Zq7!fake":',
        "password = getpass()",
        'password = environ["X"]',
        "password = user_input",
        'password = ""',
        'password = "<yours>"',
        'password = "********"',
        'password = "${UNSET}"',
        'auth = f"Bearer {token}"',
        'auth = "Bearer {token}".format(token=token)',
        'password = "%(db_password)s"',
        "set PASSWORD=%VAULT_PASS1%",
        'password: "{{ vault_password1 }}"',
        "login(password=entered_pw)",
        "password = vault.read(path1).strip()",
        "token: Optional<Bearer2>",
        "max_token = 4096",
        "She kept the secret: nobody would know.",
        'tokenizer = "Zq7!fake"',
        'password = prompt("Zq7!fake")',
        'password = os.getenv("DB_PASSWORD_2")',
        'field.setPasswordHint("Zq7!fake")',
        "https://db.invalid:8443/Zq7!fake@2x",
        "postgresql://bob:${DB_PW}@db.invalid",
        "The secret: sooner or later\n",
        "See the --password option.\nOr use --password instead\n",
        'auth = ("someone17", entered)',
        'secret:\n  "name": "vault-17x"',
        "  password: |\n  other: Zq7!fake",
        "ssh_key: ~/.ssh/id_ed25519",
        "tls_key = '/etc/tls/server1.key'",
        'private_key = "-----BEGIN RSA PRIVATE KEY-----...-----END RSA PRIVATE KEY-----"',
    ],
)
def test_ignores_non_secret_assignments(source):
    assert extract_secret_matches(source) == []


@pytest.mark.parametrize(
    ("source", "line_break"),
    [
        ("SIGNING_KEY = '''{}'''", "\n"),
        ('{{"private_key": "{}"}}', "\\n"),
        ("- tls.key: |\n    {}\n  a: 1", "\n    "),
    ],
)
def test_detects_entire_pem_private_key(source, line_break):
    # Test data: the body is not a real key.
    key = line_break.join(
        [
            "-----BEGIN RSA PRIVATE KEY-----",
            "Fake" * 16,
            "-----END RSA PRIVATE KEY-----",
        ]
    )
    assert extract_secret_matches(source.format(key)) == [("literal", key)]


@pytest.mark.parametrize(
    ("source", "kinds"),
    [
        ('passphrase = "{}"', ["literal"]),
        ("<password>{}</password>", ["literal"]),
        ('words = "{}"\ncopy = words\ndb_password = copy', ["propagated"]),
        ('token = "{}"', []),
        ('password_hint = "{}"', []),
        ('password = f"{} {{unknown}}"', []),
        ('password = "your {}"', []),
    ],
)
def test_detects_passphrase_assigned_to_high_confidence_name(source, kinds):
    # Fake passphrase for this test.
    passphrase = "correct horse battery staple now"
    assert extract_secret_matches(source.format(passphrase)) == [
        (kind, passphrase) for kind in kinds
    ]


def test_many_spaces_lower_score_without_rejecting_match():
    # Fake token for this test.
    [(*_, score)] = find_secrets(
        'token = "correct horse battery staple now"', min_score=0.1
    )
    assert 0.1 < score < 0.5


def test_reports_lexer_spans_alongside_pattern_spans():
    assert find_secrets('k = "0123456789abcdef00"; apiKey = k') == [
        ("hex", 5, 23, None, None),
        ("propagated", 5, 23, "apiKey", 1.0),
    ]
    assert extract_secret_matches('user, password = "administrator", "Zq7!fake"') == [
        ("assign", 'password = "administrator'),
        ("literal", "Zq7!fake"),
    ]
    assert extract_secret_matches('my_token = "Zq7fakefake1"') == [
        ("assign", 'token = "Zq7fakefake1'),
        ("literal", "Zq7fakefake1"),
    ]


def test_pattern_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(9)
    words = [
        "Token",
        "toKen",
        "to\N{KELVIN SIGN}en",
        "API_KEY",
        "passwd",
        "AKIA",
        "A1B2C3D",
        "0123abcd",
        "x/y+z",
    ]
    texts = ["".join(rng.choices([*words, *"==: \"'😀\n"], k=60)) for _ in range(400)]
    create_df(spark, TEXT_SCHEMA, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    patterns = [
        (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("AKIA[A-Z0-9]+", 0, 18),
        ("[0-9a-f]+", 0, 16),
    ]
    rows = secret_findings(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and all(
        any(row[column] for row in rows) for column in (1, 2, 3)
    )
    for doc_id, *counts, digest, all_spans in rows:
        spans = sorted(
            (match.start(), kind, match.end())
            for kind, (pattern, group, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, texts[doc_id])
            if len(match[group]) >= min_length
        )
        expected_spans = [
            f"{PATTERN_KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        ]
        assert counts == [sum(span[1] == kind for span in spans) for kind in range(3)]
        assert digest == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        assert [
            span for span in all_spans.split(",") if span.startswith(PATTERN_KINDS)
        ] == expected_spans


def test_handles_null_empty_long_and_duplicate_documents(spark):
    long_text = (
        "a=b=" * 50_000 + "x" * 200_000 + "\ns = s + s\n" * 20_000 + '😀 pwd="Zq7!fake"'
    )
    rows = [(1, None), (2, ""), (None, "pwd=Zq7!fake"), (3, long_text), (3, long_text)]
    scanned_df = scan_secrets(
        with_extra_columns(create_df(spark, TEXT_SCHEMA, rows), "secrets")
    ).select("doc_id", "secrets.start")
    offsets = [len(long_text) - 9]
    assert sorted_rows(scanned_df.collect()) == sorted_rows(
        [(1, []), (2, []), (None, [4]), (3, offsets), (3, offsets)]
    )


def test_empty_input(spark):
    assert scan_secrets(create_df(spark, TEXT_SCHEMA, [])).collect() == []
