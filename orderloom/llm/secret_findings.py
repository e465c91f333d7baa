"""Synthetic training data for the secret classifier, for use until enough findings are labelled.

All values are generated from hashes. None is, or ever was, a working credential.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    concat,
    concat_ws,
    initcap,
    left,
    lit,
    overlay,
    pmod,
    regexp_replace,
    repeat,
    replace,
    reverse,
    sequence,
    sha2,
    split,
    struct,
    transform,
    unhex,
    upper,
    xxhash64,
)

from orderloom.llm.secret_scan import DICTIONARY

# Templates for the text surrounding a value; "{}" is the placeholder for the value.
SECRET_TEMPLATES = (
    'api_key = "{}"',
    "API_KEY={}\n",
    'token = "{}" ',
    "access_token: {}\n",
    '"client_secret": "{}",',
    "export SECRET_KEY='{}'",
    "password={};",
    'db_password = "{}"',
    "Authorization: Bearer {}\n",
    "the secret is {} ",
    "'secret' => '{}',",
    "auth_token      = {}\n",
    "postgres://admin:{}@db.example.com",
)
PASSWORD_TEMPLATES = (
    'password = "{}"',
    "DB_PASSWORD={}\n",
    "'passwd': '{}',",
    "Pwd={};",
)
IDENTIFIER_TEMPLATES = (
    "commit {}\n",
    'sha256 = "{}"',
    "checksum: {} ",
    '"integrity": "{}",',
    "uuid={}&",
    'file_name = "{}"',
    "version: {}\n",
)
BARE_VALUE_TEMPLATES = ("{} ", "{}. ", "{}, ", "\n{}\n", "({}) ")
ASSIGNMENT_TEMPLATES = (
    "note: {} ",
    "mode = {}\n",
    'title = "{}"',
    "Contact: {}@example.com",
)
SAMPLE_PATHS = (
    ".env",
    "deploy/settings.yaml",
    "src/main.py",
    "web",
    "forum",
    None,
    "tests/test_login.py",
    "docs/setup.md",
    "package-lock.json",
)
SYLLABLES = "an be ch co de ea en er ing io la ly ment nd on ou que ra re sch st th ti ung".split()


def generate_synthetic_findings(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate labelled examples of secrets and false positives.

    Returns ``value``, ``before``, ``after``, ``path`` and ``is_secret``.
    """

    def random_int(salt: str, bound: int) -> Column:
        return pmod(xxhash64("id", lit(f"{seed} {salt}")), lit(bound)).cast("int")

    def choose(salt: str, options: Sequence[str | Column | None]) -> Column:
        return array(*map(lit, options))[random_int(salt, len(options))]

    def sample_array(
        salt: str, options: Sequence[str], min_size: int, max_size: int
    ) -> Column:
        positions = sequence(
            lit(1), min_size + random_int(salt, max_size - min_size + 1)
        )
        vocabulary = split(lit(" ".join(options)), " ")
        row_seed = random_int(f"{salt}s", 2**31 - 1)
        return transform(
            positions,
            lambda i: vocabulary[pmod(F.hash(row_seed, i), lit(len(options)))],
        )

    random_hex = sha2(concat_ws(" ", "id", lit(seed)), 512)
    words = sample_array("word", DICTIONARY, 2, 5)
    rows = spark.range(count, numPartitions=1).select(
        "id",
        random_hex.alias("hex"),
        base64(unhex(left(random_hex, lit(108)))).alias("base64"),
        array_join(words, " ").alias("words"),
        array_join(sample_array("syllable", SYLLABLES, 3, 14), "").alias("spoken"),
    )
    alphanumeric = regexp_replace("base64", "[+/]", "")
    digest = left("hex", choose("digest", [32, 40, 64]))
    digest = choose("digest case", [digest, digest, upper(digest)])
    token = left(
        choose("alphabet", [col("base64"), alphanumeric]), 20 + random_int("size", 44)
    )
    password = concat(
        left(alphanumeric, 7 + random_int("size", 8)), choose("end", "!#7")
    )
    password_with_symbol = overlay(
        password, choose("mark", "@/:=$%"), 2 + random_int("place", 5)
    )
    prefixed_secrets = [
        concat(lit("AKIA"), upper(left(alphanumeric, lit(16)))),
        concat(
            choose("brand", ["ghp_", "glpat-", "sk-", "sk_live_", "xoxb-", "AIza"]),
            left(alphanumeric, 20 + random_int("size", 29)),
        ),
        concat(lit("eyJ"), concat_ws(".", token, reverse(alphanumeric), token)),
        concat(
            lit("-----BEGIN PRIVATE KEY-----\n"),
            repeat("base64", 1 + random_int("size", 20)),
        ),
    ]
    uuid = regexp_replace("hex", "(.{8})(.{4})(.{4})(.{4})(.{12}).+", "$1-$2-$3-$4-$5")
    digits = left(regexp_replace("hex", "[a-f]", ""), 6 + random_int("size", 16))
    pseudoword = choose("case", [col("spoken"), initcap("spoken"), upper("spoken")])
    identifiers = [
        replace(col("words"), lit(" "), choose("joint", "_-/")),
        replace(initcap("words"), lit(" ")),
        upper(replace(col("words"), lit(" "), lit("_"))),
    ]
    placeholders = [
        "changeme",
        "YOUR_API_KEY_HERE",
        "x" * 24,
        "${DB_PASSWORD}",
        "[REDACTED]",
        "*" * 8,
    ]

    finding_specs = [
        (digest, SECRET_TEMPLATES, True),
        (token, SECRET_TEMPLATES, True),
        (choose("kind of secret", [password, uuid]), SECRET_TEMPLATES, True),
        (password_with_symbol, PASSWORD_TEMPLATES, True),
        (
            choose("format", prefixed_secrets),
            SECRET_TEMPLATES + BARE_VALUE_TEMPLATES * 2 + ASSIGNMENT_TEMPLATES,
            True,
        ),
        (
            choose("identifier", [digest, uuid]),
            IDENTIFIER_TEMPLATES + BARE_VALUE_TEMPLATES,
            False,
        ),
        (token, IDENTIFIER_TEMPLATES, False),
        (digits, BARE_VALUE_TEMPLATES + ASSIGNMENT_TEMPLATES, False),
        (pseudoword, BARE_VALUE_TEMPLATES + ASSIGNMENT_TEMPLATES, False),
        (
            choose("style", identifiers),
            SECRET_TEMPLATES
            + BARE_VALUE_TEMPLATES
            + ASSIGNMENT_TEMPLATES
            + IDENTIFIER_TEMPLATES,
            False,
        ),
        (choose("stand-in", placeholders), SECRET_TEMPLATES, False),
    ]
    options = [
        struct(value, choose("frame", templates), lit(label))
        for value, templates, label in finding_specs
    ]
    finding = choose("kind", options).cast(
        "struct<value:string,frame:string,label:boolean>"
    )
    template_parts = split("finding.frame", r"\{\}")
    return rows.withColumn("finding", finding).select(
        "finding.value",
        concat_ws(" ", sample_array("lead", SYLLABLES, 1, 6), template_parts[0]).alias(
            "before"
        ),
        concat_ws(" ", template_parts[1], sample_array("tail", SYLLABLES, 1, 6)).alias(
            "after"
        ),
        choose("path", SAMPLE_PATHS).alias("path"),
        col("finding.label").alias("is_secret"),
    )
