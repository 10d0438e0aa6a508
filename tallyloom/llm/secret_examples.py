"""Synthetic training examples for the secret model, covering formats a corpus has no labels for.

All values are randomly generated. Positive examples follow the published formats of common
credentials, and negative examples mimic the most common false positives of secret scanners.
"""

from __future__ import annotations

from random import Random
from string import Formatter, ascii_letters, ascii_lowercase, ascii_uppercase, digits

from tallyloom.llm.char_cnn import Snippet

# In a template, {name:n} expands to n random characters from an alphabet, and {name:m-n} to m to n.
_ALPHABETS = {
    "word": ascii_lowercase + "aeiou" * 2,
    "prose": ascii_lowercase + "aeiou" * 2 + " " * 8 + "é,.\nT",
    "code": ascii_letters + digits * 3 + "abcdef" * 2 + " =:_(){}\"'",
    "upper": ascii_uppercase,
    "digit": digits,
    "hex": digits + "abcdef",
    "caps": ascii_uppercase + digits,
    "alnum": ascii_letters + digits,
    "base64": ascii_letters + digits + "+/",
    "urlsafe": ascii_letters + digits + "-_",
}
_NEUTRAL_PREFIXES = ("{prose:30} ", "{prose:30} ", "{code:30} {word:0-6} ", "")

# Credentials identifiable by format alone, regardless of context.
_VENDOR_TOKEN_TEMPLATES = (
    "ghp_{alnum:36}",
    "gho_{alnum:36}",
    "github_pat_{alnum:22}_{alnum:59}",
    "glpat-{urlsafe:20}",
    "xoxb-{digit:12}-{digit:13}-{alnum:24}",
    "sk_live_{alnum:24}",
    "sk-{alnum:32-48}",
    "AIza{urlsafe:35}",
    "AKIA{caps:16}",
    "ASIA{caps:16}",
    "npm_{alnum:36}",
    "hf_{alnum:34}",
    "SG.{urlsafe:22}.{urlsafe:43}",
    "eyJ{urlsafe:17-33}.eyJ{urlsafe:20-60}.{urlsafe:43}",
)
# Values whose label depends on the preceding context.
_OPAQUE_TOKEN_TEMPLATES = (
    "{hex:24-64}",
    "{alnum:16-40}",
    "{base64:22-43}=",
    "{urlsafe:20-43}",
)
_PASSWORD_TEMPLATES = (
    "{upper:1}{word:6-10}{digit:2-4}",
    "{word:4-6}{digit:1-2}{upper:1}{word:4-6}",
)
_SECRET_PREFIXES = (
    "{prose:20} Authorization: Bearer ",
    "{prose:20} Authorization: Basic ",
    "{prose:20} X-Api-Key: ",
    "{prose:30} pwd=",
    "{prose:30} pass: ",
    "{prose:20} passphrase = '",
    "{prose:20} password = ",
    "{prose:20} the password is ",
    "{prose:20} --password ",
    '{prose:20} "credential": "',
    "{prose:20} {upper:2-6}_ACCESS_KEY=",
    "{prose:20} {word:2-6}_secret_key = ",
    "{prose:20} private_key: ",
    "{prose:30} auth=",
    "{prose:20} {word:5-8}://{word:4-8}:",
)
_BENIGN_PREFIXES = (
    "{prose:30} commit ",
    "{prose:30} sha256: ",
    "{prose:30} md5=",
    "{prose:30} checksum = ",
    '{prose:30} ETag: "',
    "{prose:30} request_id=",
    '{prose:30} "trace_id": "',
    "{prose:20} image/png;base64,",
)
_BENIGN_TEMPLATES = (
    "{hex:8}-{hex:4}-{hex:4}-{hex:4}-{hex:12}",
    "{digit:2-3}.{digit:1-3}.{digit:2-3}.{digit:2-3}",
    "{digit:10-19}",
    "+{digit:1-2}-{digit:3}-{digit:3}-{digit:4}",
    "20{digit:2}-{digit:2}-{digit:2}T{digit:2}",
    "v{digit:1}.{digit:1-2}.{digit:1-2}-{word:2-5}{digit:1}",
    "{word:3-9}.{digit:1-5}",
    "{word:4-8}{digit:1-3}.{word:4-8}.{word:2-3}",
    "{word:3-8}{upper:1}{word:3-8}{upper:1}{word:2-8}",
    "{upper:1}{word:3-8}{upper:1}{word:4-9}{digit:0-2}",
    "{word:1-3}{upper:8-16}",
    "{upper:3-8}_{upper:3-8}_{digit:1-3}",
    "{word:3-8}_{word:3-8}_{digit:1-4}.{word:3}",
    "/{word:3}/{word:3-8}/{word:4-8}{digit:1}/{word:4-9}",
    "//www.{word:5-9}.com/{word:4-8}/{digit:2-6}",
    "{upper:2-4}-{digit:4}-{digit:3-6}",
)
_SUFFIXES = (" {prose:8}",) * 2 + (
    "\n{prose:8}",
    '", {prose:6}',
    "@{word:8}",
    ". {prose:6}",
    "",
)

# Each category is (prefix templates, value templates, is_secret).
_EXAMPLE_CATEGORIES = (
    (
        _NEUTRAL_PREFIXES * 6 + _SECRET_PREFIXES + _BENIGN_PREFIXES,
        _VENDOR_TOKEN_TEMPLATES,
        True,
    ),
    (_SECRET_PREFIXES, _OPAQUE_TOKEN_TEMPLATES + _PASSWORD_TEMPLATES, True),
    (_BENIGN_PREFIXES, _OPAQUE_TOKEN_TEMPLATES, False),
    (_NEUTRAL_PREFIXES * 6 + _BENIGN_PREFIXES, _BENIGN_TEMPLATES, False),
)


def generate_synthetic_findings(
    count: int, seed: int = 0
) -> list[tuple[Snippet, bool]]:
    """Generate ``count`` (snippet, is_secret) examples, half of which are secrets."""
    rng = Random(seed)
    findings = []
    for i in range(count):
        prefixes, values, is_secret = _EXAMPLE_CATEGORIES[i % len(_EXAMPLE_CATEGORIES)]
        parts = (
            _fill_template(rng.choice(templates), rng)
            for templates in (prefixes, values, _SUFFIXES)
        )
        findings.append((Snippet(*parts), is_secret))
    return findings


def _fill_template(template: str, rng: Random) -> str:
    parts = []
    for literal, alphabet, length_spec, _ in Formatter().parse(template):
        parts.append(literal)
        if alphabet:
            bounds = [int(length) for length in length_spec.split("-")]
            parts += rng.choices(
                _ALPHABETS[alphabet], k=rng.randint(bounds[0], bounds[-1])
            )
    return "".join(parts)
