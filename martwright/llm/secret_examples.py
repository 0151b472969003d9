"""Generate synthetic credentials and hard negatives as training data for the secret tagger.

Training on regex matches alone would only teach the tagger what the patterns already detect.
All values are randomly generated; none is a real credential.
"""

import string
from functools import partial
from random import Random

_ALPHANUMERIC = string.ascii_letters + string.digits
_HEX = string.digits + "abcdef"

# Publicly documented prefixes of access tokens.
_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "hf_",
    "npm_",
    "SG.",
)

# Common credential names and templates for the lines they appear in.
_NAMES = (
    "password passphrase pwd pass secret token key credential auth api_key access_key private_key "
    "client_secret secret_key auth_token DB_PASS API_KEY SECRET_KEY ACCESS_TOKEN signature"
).split()
_SECRET_LINES = (
    '{name} = "{value}"',
    "{name}={value}",
    "{name}: {value}",
    '"{name}": "{value}",',
    "export {name}='{value}'",
    "{name} => '{value}'",
    "--{name} {value}",
    "<{name}>{value}</{name}>",
    "the {name} is {value}",
    "my {name} is {value}.",
    "Authorization: Bearer {value}",
    "Authorization: Basic {value}",
    "postgres://{word}:{value}@{word}.example/{word}",
    "mysql://admin:{value}@db.example/{word}",
    "https://{word}.example/{word}?{name}={value}&{word}=1",
)

# Hard negatives: benign settings and sentences that resemble the templates above.
_WORDS = (
    "user name host port value index config server request handler buffer message content version "
    "required missing invalid expired default internationalization authentication responsibility"
).split()
_SETTING_LINES = (
    '{word} = "{value}"',
    "{word}={value}",
    "{word}: {value}",
    '"{word}": "{value}",',
    "--{word} {value}",
    "the {word} is {value}",
)
_HARMLESS_LINES = (
    *_SETTING_LINES,
    "the {name} is {word}",
    "my {name} is {word}.",
    "{name} {word}",
    "{name} = None",
    "{name}: ${{{word}}}",
    "{value}",
    "{value}.",
    "({value}),",
)

# Contexts where random-looking values are public: short digests, colour codes and IDs in URLs.
_DIGEST_LINES = (
    "commit {value}",
    "revision {value}",
    "fixed in {value}.",
    "{word}@{value}",
)
_COLOUR_LINES = ("color: #{value};", "{word}: #{value}", '{word}="#{value}"')
_LINK_LINES = (
    "https://{word}.example/watch?v={value}",
    "https://{word}.example/{word}?id={value}&{word}=1",
    "https://{word}.example/?{word}={value}",
    "https://{word}.example/{value}",
)


def generate_secret_line(random: Random) -> tuple[str, str, str]:
    """Generate a line containing a synthetic credential, as ``(prefix, secret, suffix)``."""
    rand_str = partial(_random_string, random)
    url_safe = _ALPHANUMERIC + "_-"
    account_id = "-".join(rand_str(string.digits, 10, 13) for _ in range(2))
    standalone_secrets = [
        random.choice(_PREFIXES) + rand_str(_ALPHANUMERIC, 20, 48),
        f"xoxb-{account_id}-{rand_str(_ALPHANUMERIC, 24, 32)}",
        f"eyJ{rand_str(url_safe, 17, 33)}.eyJ{rand_str(url_safe, 20, 80)}.{rand_str(url_safe, 43, 43)}",
        rand_str(_ALPHANUMERIC + "+/", 38, 64) + random.choice(["", "=", "=="]),
    ]
    contextual_secrets = [
        rand_str(_ALPHANUMERIC, 12, 32),
        rand_str(string.ascii_lowercase + string.digits, 11, 31)
        + rand_str(string.digits, 1, 1),
        rand_str(string.ascii_uppercase + string.digits, 19, 31)
        + rand_str(string.digits, 1, 1),
        rand_str(_HEX.upper(), 16, 40),
        rand_str(_HEX, 12, 23),
        rand_str(_ALPHANUMERIC, 5, 9)
        + random.choice("!#$%&*@")
        + rand_str(_ALPHANUMERIC, 4, 9),
    ]
    if random.random() < 0.2:
        return "", random.choice(standalone_secrets), ""
    prefix, suffix = _fill_template(random, random.choice(_SECRET_LINES), "\0").split(
        "\0"
    )
    return prefix, random.choice(standalone_secrets + contextual_secrets), suffix


def generate_benign_line(random: Random) -> str:
    """Generate a line containing a non-secret setting, identifier, number or address."""
    words = random.sample(_WORDS, random.randint(2, 4))
    randint = random.randint
    values = [
        words[0],
        words[0] + "".join(map(str.title, words[1:])),
        "".join(map(str.title, words)) + random.choice(["", "2", "64"]),
        "_".join(words).upper(),
        random.choice("_-.").join(words),
        f"/{'/'.join(words)}/v{randint(1, 9)}",
        f"https://{words[0]}.example/{words[1]}/{randint(1, 9999)}",
        f"{words[0]}.{randint(1, 99)}@{words[1]}{randint(1, 9)}.example",
        ".".join(str(randint(0, 255)) for _ in words),
        f"{randint(1990, 2030)}-{randint(1, 12):02}-{randint(1, 28):02}T{randint(0, 23):02}:00:00Z",
        str(randint(0, 10 ** randint(1, 19))),
        f"{words[0]}{randint(0, 2048)}",
        f"{words[0][:1]}{words[1][:5].title()}{randint(1, 512)}{words[0][:3].title()}Max",
    ]
    if random.random() < 0.1:
        random_id = "".join(
            random.choices(string.ascii_lowercase + string.digits, k=randint(7, 16))
        )
        return _fill_template(random, random.choice(_SETTING_LINES), random_id)
    return _fill_template(random, random.choice(_HARMLESS_LINES), random.choice(values))


def generate_public_id_line(random: Random) -> str:
    """Generate a line with a random value that only its context identifies as non-secret."""
    templates, value = random.choice(
        [
            (_DIGEST_LINES, _random_string(random, _HEX, 7, 12)),
            (
                _COLOUR_LINES,
                _random_string(random, random.choice([_HEX, _HEX.upper()]), 6, 6),
            ),
            (_LINK_LINES, _random_string(random, _ALPHANUMERIC, 6, 16)),
        ]
    )
    return _fill_template(random, random.choice(templates), value)


def _random_string(random: Random, alphabet: str, shortest: int, longest: int) -> str:
    return "".join(random.choices(alphabet, k=random.randint(shortest, longest)))


def _fill_template(random: Random, template: str, value: str) -> str:
    return template.format(
        name=random.choice(_NAMES), word=random.choice(_WORDS), value=value
    )
