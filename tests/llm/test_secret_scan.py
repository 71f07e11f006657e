import hashlib

from adscope.llm.secret_scan import candidates, document_secrets, label_findings, redact_secrets, scan_secrets

SCHEMA = "doc_id long, text string, value string, label int"


def made_up(i):
    """Credentials and look-alikes invented for the test."""
    key = hashlib.sha256(str(i).encode()).hexdigest()[:40]
    return [f'set token = "{key}" and go', f"api_key: {key} now", f"card {int(key[:14], 16):016d} paid", f"the {'thingandtheother' + 'abcdefghij'[i % 10]} was said",
            f'see password = "{key}" there'][i % 5], key if i % 5 in (0, 1, 4) else None


def test_tells_unseen_secrets_from_words_and_numbers(spark):
    rows = [(i, made_up(i)[0], None, 1) for i in range(600)]
    # Two credentials that no name introduces.
    bare = [(1000 + i, f'use "{hashlib.md5(str(i).encode()).hexdigest()}ab" here', None, 1) for i in range(20)]
    docs = spark.createDataFrame(rows + bare, SCHEMA)
    found = {r.doc_id: r for r in scan_secrets(docs).collect()}
    assert all(found[i].is_secret == (made_up(i)[1] is not None) for i in range(600))
    assert sum(found[i].is_secret for i in range(1000, 1020)) >= 18
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert len(clean) == len(rows + bare) and clean[0] == 'set token = "[SECRET]" and go' and clean[2] == rows[2][1]


def test_candidates_and_odd_rows(spark):
    text = "é " * 50_000 + "0123456789abcdef0 x fedcba9876543210-"
    docs = spark.createDataFrame([(1, text, "v", 1), (2, None, None, None), (3, "", None, None), (None, "0123456789abcdef", None, None), (4, "short", None, None), (4, "short", None, None)], SCHEMA)
    found = candidates(docs).collect()
    assert {(r.doc_id, r.start, r.value) for r in found} == {(1, 100_000, "0123456789abcdef0"), (1, 100_020, "fedcba9876543210-"), (None, 0, "0123456789abcdef")}
    assert redact_secrets(docs).count() == 6 and redact_secrets(docs).columns == docs.columns
    assert scan_secrets(spark.createDataFrame([], SCHEMA)).collect() == []


def test_short_and_punctuated_credentials(spark):
    # Credentials invented for the test.
    texts = ['password = "Hunter2!x" then type Hunter2!x', 'password: "c0rrect.horse!battery"', "pwd: a1, a1b stays", "author: Smith99", 'secret = "two w0rds" x']
    filler = [made_up(i)[0] for i in range(200)]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts + filler)], SCHEMA)
    found = {(r.doc_id, r.value) for r in candidates(docs).where("doc_id < 5").collect()}
    assert found == {(0, "Hunter2!x"), (1, "c0rrect.horse!battery"), (2, "a1"), (4, "two w0rds")}
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert [clean[i] for i in range(5)] == ['password = "[SECRET]" then type [SECRET]', 'password: "[SECRET]"', "pwd: [SECRET], a1b stays", "author: Smith99", 'secret = "[SECRET]" x']


def test_names_joined_to_their_values(spark):
    # Credentials invented for the test; no text holds a look-alike to learn from.
    texts = ["api_key=0123456789abcdef0123", "export SERVICE_ACCESS_KEY=abcdef0123456789abcd", "http://a.b/c?token=0123456789abcdef4567&page=2", "PASSWORD=letmein"]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)
    clean = {r.doc_id: r.text for r in redact_secrets(docs.where("doc_id != 1")).collect()}
    assert clean == {0: "api_key=[SECRET]", 2: "http://a.b/c?token=[SECRET]&page=2", 3: "PASSWORD=[SECRET]"}
    labels = {r.value: r.label for r in label_findings(candidates(docs)).collect()}
    assert labels == {"0123456789abcdef0123": 1, "SERVICE_ACCESS_KEY": 0, "abcdef0123456789abcd": 1, "0123456789abcdef4567": 1, "letmein": None}


def test_documents_table(spark, small_dir):
    found = document_secrets(spark, small_dir.replace("sf0.001", "sf0.01")).collect()
    assert any(r.is_secret for r in found) and not all(r.is_secret for r in found)


def test_prose_after_a_credentials_name_stays_whole(spark):
    # Sentences and credentials invented for the test; none gives the forest both kinds to learn from.
    texts = ["The secret: everyone knew it already.", "Our password: don't tell.", 'The secret: "nobody knows"', "password: hunter2", "api_key          =      k3y!", "token:\t\t\tab12"]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], SCHEMA)
    clean = [r.text for r in redact_secrets(docs).orderBy("doc_id").collect()]
    assert clean == [*texts[:3], "password: [SECRET]", "api_key          =      [SECRET]", "token:\t\t\t[SECRET]"]


def test_columns_with_any_name_stay(spark):
    # A credential invented for the test.
    docs = spark.createDataFrame([(1, "password = a1b2", 5, 6, 7, 8)], "doc_id long, text string, _key int, _secrets int, _word int, _bits int")
    assert [tuple(r) for r in redact_secrets(docs).collect()] == [(1, "password = [SECRET]", 5, 6, 7, 8)]
