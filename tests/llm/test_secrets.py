"""The secret scan on typical places of keys and on ordinary code, like those in its examples. All keys and passwords are made up."""

from __future__ import annotations

import random
import string

import pytest

from wordtide.llm import secrets

ALNUM = string.ascii_letters + string.digits
SECRET = ["DB_PASSWORD={p}", "  password: '{p}'", "mysql --password={p} -u root", "amqp://worker:{p}@queue.example:5672/jobs",
          "headers = {{'X-Auth-Token': '{h}'}}", "git clone https://{g}@host.example/team/code.git", "| key id | {a} |", "session={j}; path=/",
          "-----BEGIN OPENSSH PRIVATE KEY-----\n{k}\n-----END OPENSSH PRIVATE KEY-----", "SECRET_KEY = '{h}'", "export GITHUB_TOKEN={g}"]
ORDINARY = ["app = Flask(__name__); auth = HTTPBasicAuth()", "s3 = client = boto3.client('s3')", "def f(token: Optional[str] = None): pass", "auth = Auth(app)",
            "tokens = tokenizer.encode(text)", "password = getpass.getpass('Password: ')", "import secrets; secrets.token_hex(16)", "access = Access.READ | Access.WRITE",
            "commit {h} fixes the build", "sha256 {h}", "https://host.example/articles/2024/05/12/how-to-write", "user_profile_handler_version_2",
            "the client: a large company", "call 0123456789012345 for details", "private def read(self): return self.client", "client = new HttpClient(options);"]


def filled(template, rng):
    pick = lambda letters, n: "".join(rng.choices(letters, k=n))
    values = {"p": pick(ALNUM, 7) + rng.choice("!#%") + "7", "h": pick("0123456789abcdef", 40), "g": "ghp_" + pick(ALNUM, 36),
              "a": "AKIA" + pick(string.ascii_uppercase + string.digits, 16), "j": f"eyJ{pick(ALNUM, 20)}.eyJ{pick(ALNUM, 50)}.{pick(ALNUM, 43)}",
              "k": "\n".join(pick(ALNUM + "+/", 70) for _ in range(5))}
    return template.format(**values), next((v for k, v in values.items() if "{" + k + "}" in template), "")


@pytest.fixture(scope="module")
def scanner(spark):
    docs = spark.createDataFrame([(1, "ordinary words of a small made-up text about profiles and versions " * 3), (2, None)], "doc_id long, text string")
    return secrets.default_scanner(docs)


def test_precision_and_recall_on_typical_places(scanner):
    rng, found, wrong, missed = random.Random(9), 0, [], []
    for _ in range(20):
        for template in SECRET:
            text, value = filled(template, rng)
            spans = secrets.scan(text, scanner)[1]
            whole = any(start <= text.index(value) and end >= text.index(value) + len(value) for start, end in spans)
            found += whole
            missed += [] if whole else [template]
        for template in ORDINARY:
            text, _ = filled(template, rng)
            if secrets.scan(text, scanner)[1]:
                wrong.append(template)
    recall, precision = found / (20 * len(SECRET)), found / (found + len(wrong))
    print(f"recall {recall:.3f}, precision {precision:.3f}", set(missed), set(wrong))
    assert recall > 0.9 and precision > 0.95


def test_odd_rows(spark, scanner):
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    rows = [(1, f'token = "{key}"', "a"), (1, f'token = "{key}"', "a"), (None, None, "b"), (2, "", "c"), (3, "word " * 200_000 + f'token = "{key}"', "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = secrets.find_secrets(docs, scanner).collect()
    assert sorted((r.doc_id or 0, len(r.secrets)) for r in found) == [(0, 0), (1, 1), (1, 1), (2, 0), (3, 1)]
    masked = secrets.mask_secrets(docs, scanner)
    assert masked.columns == docs.columns
    assert sorted(len(r.text) for r in masked.where("doc_id is not null").collect()) == [0, 18, 18, 1_000_018]
