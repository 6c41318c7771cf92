"""Generate training data without real credentials by inserting random secrets and hard negatives into passages."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

# A text and the code point ranges of its secrets.
Example = tuple[str, Sequence[tuple[int, int]]]

_ALPHANUMERIC = string.ascii_letters + string.digits
_ALPHABETS = {
    "alnum": _ALPHANUMERIC,
    "base64": _ALPHANUMERIC + "+/",
    "url64": _ALPHANUMERIC + "-_",
    "password": _ALPHANUMERIC + "!@#$%&*?",
    "upper": string.ascii_uppercase + string.digits,
    "lower": string.ascii_lowercase + string.digits,
    "hex": "0123456789abcdef",
    "digits": string.digits,
}

# Template grammar. Alternatives are separated by |, <name> expands to one of that rule's alternatives, <word> is a word
# from the passage, <alphabet:a-b> is a to b random characters, and «...» marks a secret.
_GRAMMAR = {
    # Published prefixes and lengths of common token formats, which are secrets in any context.
    "known": "ghp_<alnum:36-36>|gho_<alnum:36-36>|github_pat_<alnum:22-22>_<alnum:59-59>|glpat-<url64:20-20>"
    "|xoxb-<digits:11-13>-<digits:11-13>-<alnum:24-24>|xoxp-<digits:11-13>-<alnum:24-32>|sk_live_<alnum:24-32>"
    "|sk-<alnum:32-48>|AIza<url64:35-35>|AKIA<upper:16-16>|ASIA<upper:16-16>|npm_<alnum:36-36>|hf_<alnum:34-34>"
    "|eyJ<url64:17-33>.eyJ<url64:24-80>.<url64:43-43>|<alnum:28-48>|<base64:40-40>",
    "random": "<known>|<alnum:16-32>|<url64:20-44>|<base64:22-43>=|<hex:16-64>|<lower:16-32>|<uuid>",
    "chosen": "<password:8-20>|<alnum:8-14>|<word><digits:1-4>|<Word><digits:2-4>!|<Word>-<word>-<digits:2-2>",
    "uuid": "<hex:8-8>-<hex:4-4>-<hex:4-4>-<hex:4-4>-<hex:12-12>",
    "key": "token|api_key|apiKey|API_KEY|secret|client_secret|SECRET_KEY|access_token|auth|aws_secret_access_key"
    "|private_key|credential|credentials|X-Api-Key|<word>_key|<word>_TOKEN",
    "pass": "password|Password|passwd|pwd|pass|DB_PASS|DB_PASSWORD|passphrase|secret",
    "plain": "name|user|host|path|version|mode|title|size|url|<word>|<word>_<word>",
    "digest": "commit|sha256|md5|checksum|etag|revision|hash|id|request_id|uuid|order",
    "is": "=| = |: |:| := | => ",
    "scheme": "postgres|mysql|mongodb|redis|amqp|https|ftp",
    "value": "<word>|<Word>|<word><digits:1-2>|<digits:1-6>|true|/<word>/<word>/<word>.txt|<word>_<word>_<word>"
    "|<Word><Word><Word>|v<digits:1-1>.<digits:1-2>.<digits:1-2>|<digits:4-4>-<digits:2-2>-<digits:2-2>T<digits:2-2>",
    "secret": """«<known>»|«<known>»|"«<known>»"|<key><is>«<random>»|<key><is>"«<random>»"|<key><is>'«<random>»';"""
    """|"<key>": "«<random>»",|<pass><is>«<chosen>»|<pass><is>"«<chosen>»"|'<pass>': '«<chosen>»'"""
    "|the <pass> is «<chosen>»|my <key> is «<random>».|Authorization: Bearer «<random>»|Bearer «<random>»"
    "|Authorization: Basic «<base64:16-40>==»|--<pass> «<chosen>»"
    "|<scheme>://<word>:«<alnum:8-20>»@<word>.example.com/<word>"
    "|\n-----BEGIN PRIVATE KEY-----\n«<base64:64-64>\n<base64:64-64>\n<base64:20-60>==»\n-----END PRIVATE KEY-----\n",
    "harmless": """<value>|<plain><is><value>|<plain><is>"<value>"|"<plain>": "<value>",|<digest> <hex:7-20>"""
    "|<digest><is><hex:8-20>|<digest><is><uuid>|<uuid>|<digits:8-19>|+1 (<digits:3-3>) 555-<digits:4-4>"
    "|<digits:1-3>.<digits:1-3>.<digits:1-3>.<digits:1-3>|<word>.<digits:2-2>@<word><digits:1-1>.example.com"
    "|https://<word>.example.org/<word>/<digits:3-5>?<word>=<digits:1-2>"
    "|<scheme>://<word>.example.com:<digits:4-4>/<word>|the <pass> is <word>|<key> <word>|<pass> <word>"
    "|<key> = <word>.get(<word>)|<key><is>${<word>}|<pass><is>None|<word><word><word><word>|<Word><word><word>"
    "|<WORD>!!|<WORD><WORD><WORD>|<word>***",
}
_PLACEHOLDER = re.compile(r"<(\w+)(?::(\d+)-(\d+))?>")
_FALLBACK_PASSAGE = "The service reads these settings when it starts, and writes a line to its log for each."


def generate_synthetic_examples(
    passages: Sequence[str], num_examples: int, seed: int
) -> list[Example]:
    """Generate ``num_examples`` examples, about a quarter as config files and the rest as prose."""
    rng, examples = random.Random(seed), []
    passages = [re.sub("[«»]", '"', passage) for passage in passages] or [
        _FALLBACK_PASSAGE
    ]
    for i in range(num_examples):
        passage, is_prose = passages[i % len(passages)], rng.random() < 0.75
        words = re.findall(r"[^\W\d_]{2,20}", passage) or _FALLBACK_PASSAGE.split()[:3]
        parts = passage.split(" ") if is_prose else []
        templates = ["<secret>"] * rng.randint(0, 2) + ["<harmless>"] * rng.randint(
            1, 3 if is_prose else 8
        )
        for template in templates:
            parts.insert(
                rng.randint(0, len(parts)), _expand_template(template, words, rng)
            )
        examples.append(_parse_marked_example((" " if is_prose else "\n").join(parts)))
    return examples


def _expand_template(template: str, words: Sequence[str], rng: random.Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        name, min_length, max_length = placeholder.groups()
        if min_length:
            return "".join(
                rng.choices(
                    _ALPHABETS[name], k=rng.randint(int(min_length), int(max_length))
                )
            )
        if name.lower() == "word":
            return {"word": str.lower, "Word": str.capitalize, "WORD": str.upper}[name](
                rng.choice(words)
            )
        return _expand_template(rng.choice(_GRAMMAR[name].split("|")), words, rng)

    return _PLACEHOLDER.sub(expand_placeholder, template)


def _parse_marked_example(marked_text: str) -> Example:
    secrets = re.finditer("«[^»]*»", marked_text)
    ranges = [
        (secret.start() - 2 * i, secret.end() - 2 * i - 2)
        for i, secret in enumerate(secrets)
    ]
    return re.sub("[«»]", "", marked_text), ranges
