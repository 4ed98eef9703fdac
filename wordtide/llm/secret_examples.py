"""Labelled findings to start from, for users who have none of their own.

Every value here is made up: drawn at random from a fixed seed and placed in
sentences and settings of the kind that real findings stand in.
"""

from __future__ import annotations

import random
import string

HEX, ALNUM = "0123456789abcdef", string.ascii_letters + string.digits
NAMES = ["token", "api_key", "apikey", "secret", "password", "access_token", "client_secret", "auth_token", "private_key"]
WORDS = ["user", "profile", "handler", "version", "report", "image", "session", "module", "config", "service", "update",
         "build", "archive", "section", "table", "index", "cache", "default", "request", "history"]
SECRET_PLACES = ['{name} = "{x}"', "{name}: {x}", "{name}={x}", "export {name}={x}", "Authorization: Bearer {x}",
                 "'{name}': '{x}'", "the {name} is {x}"]
OTHER_PLACES = ["commit {x}", "sha256: {x}", "checksum = {x}", "md5 {x}", "order {x} was shipped", "see {x} for more",
                "call {x} today", "file {x} was read", "id {x}", "https://host.example/{x}", "/var/lib/{x}", "{x}"]

#: Where passwords stand, and what else stands after such names.
PASSWORD_PLACES = ['{name} = "{x}"', "{name}='{x}'", '"{name}": "{x}"', "{name}={x}", "{name}: {x}", "{name} = {x}", "https://host.example/?{name}={x}&page=2"]
NAMED_PLACES = ["{name}: {x}", "{name} = {x}", "{name}={x}", "{name}: {x} and more", "the {name}: {x}"]
PLAIN_NAMES = ["author", "access", "client", "private", "authors", "authority", "client name", "token", "password", "secret"]
PLAIN_VALUES = ["None", "null", "true", "false", "required", "string", "str", "optional", "public", "the", "a", "it", "see", "we", "not", "limited",
                "your_password", "my_token", "<password>", "${TOKEN}", "{{ secret }}", "$PASSWORD", "getpass()", "os.environ[", "config.token",
                "settings.secret", "self.password", "read_token(", "0", "1", "12", "2024", "****", "...", "-"]

#: Where keys stand that show what they are.
KEY_PLACES = ["{x}", "see {x} for more", "key {x}", "aws_access_key_id = {x}", "login with {x} now", "'{x}'", "Authorization: Bearer {x}", "curl -u {x}:"]
#: Ordinary code around names of secrets; {a} and {b} are any words.
CODE = ["{a} = Auth({b})", "auth = {A}Auth({b}, {a})", "client = {a}.client('{b}')", "token: Optional[str] = None", "def {a}(token: str, password: str) -> {B}:",
        "self.secret = secret", "self.{a}_token = {b}_token", "password = request.{a}['password']", "if token == {a}.token:", "token = {a}.get('{b}')",
        "access: List[{A}] = []", "private: bool = False", "client = {A}{B}(config)", "secret = os.environ['{a}']", "auth={a}.auth, {b}=1", "const token = await {a}({b});",
        "password = input('{a}: ')", "credentials = load_{a}(path)", "token_type: '{a}'", "client: {A}Client[{B}]", "authorize({a}={b})", "passwords = [{a} for {a} in {b}]", "auth = {A}({b})", "client = {a}.{b}('{a}", "token = {A}{B}()", "secret = {a}[0]", "client = {A}.{B}", "private = {A}.{B} + {B}.{a}", "auth: {a}.{B} | {b}.{A}", "ssh://{a}@host.example/{b}"]


def example_findings(n: int = 6000, seed: int = 11) -> list[tuple[str, int, int, bool]]:
    """(text, start, end, is_secret) for `n` made-up candidates, half of them secrets."""
    rng = random.Random(seed)
    pick = lambda letters, size: "".join(rng.choices(letters, k=size))

    def secret() -> str:
        value = rng.choice([lambda: pick(HEX, rng.choice([32, 40, 64])), lambda: pick(ALNUM, rng.randint(20, 48)),
                            lambda: pick(ALNUM + "+/", 43) + "=", lambda: rng.choice(["key-", "pk_", "tok_"]) + pick(ALNUM, 32)])()
        return value if any(c.isdigit() for c in value) else value + "7"

    def syllables() -> str:
        return "".join(rng.choice("bcdfghklmnprstvw") + rng.choice("aeiou") for _ in range(rng.randint(2, 4))) + rng.choice(["", "n", "r", "s"])

    def password() -> str:
        word = rng.choice([syllables, lambda: rng.choice(WORDS)])
        return rng.choice([
            lambda: word().capitalize() + str(rng.randint(1, 2030)) + rng.choice(["", *"!?#$%&*."]), lambda: word() + pick(string.digits, rng.randint(1, 4)),
            lambda: pick(ALNUM + "!#$%*+-.:?@^_~", rng.randint(6, 24)) + rng.choice(ALNUM), lambda: pick(ALNUM, rng.randint(6, 15)),
            lambda: rng.choice("-_!").join(word().capitalize() for _ in range(rng.randint(2, 4))),
            lambda: word().replace("a", "@").replace("o", "0").replace("e", "3").capitalize() + rng.choice("!#$1")])()

    def other() -> str:
        return rng.choice([
            lambda: pick(string.digits, rng.randint(16, 20)), lambda: pick(HEX, rng.choice([32, 40, 64])),
            lambda: "_".join(rng.choices(WORDS, k=3)) + f"_{rng.randint(1, 99)}",
            lambda: "/".join(rng.choices(WORDS, k=3)) + f"/{rng.randint(1, 999)}",
            lambda: "-".join(pick(HEX, k) for k in (8, 4, 4, 4, 12)) + "0",
            lambda: "".join(rng.choices(WORDS, k=3)) + str(rng.randint(1, 99)),
            lambda: "x" * rng.randint(16, 24) + "1", lambda: f"2024-0{rng.randint(1, 9)}-1{rng.randint(0, 9)}-{pick(string.digits, 8)}"])()

    def shown() -> tuple[str, str]:
        """A key that shows what it is, and its place."""
        part = lambda size: pick(ALNUM + "-_", size)
        return rng.choice([
            lambda: (rng.choice(["ghp_", "gho_", "ghs_", "glpat-", "npm_", "sk_live_", "xoxb-", "AIza"]) + pick(ALNUM, rng.randint(20, 40)), rng.choice(KEY_PLACES)),
            lambda: (rng.choice(["AKIA", "ASIA"]) + pick(string.ascii_uppercase + string.digits, 16), rng.choice(KEY_PLACES)),
            lambda: (f"eyJ{part(30)}.eyJ{part(60)}.{part(43)}", rng.choice(KEY_PLACES)),
            lambda: (password().replace("@", "").replace("/", "") or "x", rng.choice(["postgres", "mysql", "mongodb+srv", "redis", "https"]) + "://user:{x}@host.example/data"),
            lambda: ("ghp_" + pick(ALNUM, 36), "https://{x}@host.example/data"),
            lambda: ("\n".join(pick(ALNUM + "+/", 64) for _ in range(rng.randint(3, 8))), "-----BEGIN " + rng.choice(["RSA ", "EC ", ""]) + "PRIVATE KEY-----\n{x}\n-----END"),
        ])()

    def code() -> str:
        a, b = (rng.choice([*WORDS, syllables()]) + rng.choice(["", "", "", str(rng.randint(1, 9))]) for _ in "ab")
        return rng.choice(CODE).format(a=a, b=b, A=a.capitalize(), B=rng.choice([b.capitalize(), b.upper()]))

    out = []
    for i in range(n):
        if i % 8 == 3:
            value, place = shown()
            out.append((place.replace("{x}", value), start := place.index("{x}"), start + len(value), True))
            continue
        if i % 8 == 4:
            line = code()
            out.append((line, 0, len(line), False))
            continue
        value = secret() if i % 2 else other()
        place = rng.choice(SECRET_PLACES if i % 2 else OTHER_PLACES).replace("{name}", rng.choice(NAMES))
        if i % 4 == 1:
            value, place = password(), rng.choice(PASSWORD_PLACES).replace("{name}", rng.choice([*NAMES, "password", "passwd", "db_password", "pwd"]))
            if place[-1] in "\"'" and rng.random() < 0.2:            # in quotes, letters alone can be a password
                value = syllables()
            if "?" in place:
                value = value.replace("&", "").replace("#", "")
        elif i % 4 == 2:
            value = rng.choice([lambda: rng.choice(PLAIN_VALUES), lambda: rng.choice(WORDS), syllables, lambda: syllables().capitalize()])()
            place = rng.choice(NAMED_PLACES).replace("{name}", rng.choice([*NAMES, *PLAIN_NAMES]))
        before = " ".join(rng.choices(WORDS, k=rng.randint(0, 4)))
        text, start = f"{before} {place.replace('{x}', value)} {rng.choice(WORDS)}", len(before) + 1 + place.index("{x}")
        if rng.random() < 0.15:
            text, value = text.upper(), value.upper()
        out.append((text, start, start + len(value), bool(i % 2)))
    return out
