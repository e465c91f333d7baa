"""Detect credentials in text with a high-recall regex and a random forest false-positive filter.

The forest is trained with Spark ML and compiled into a single SQL expression, so scanning and
redaction run row by row, without Python UDFs and without shuffling document text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    expr,
    greatest,
    left,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from orderloom.llm.frames import nest_columns, unnest_columns
from orderloom.sources import storage

CONTEXT_CHARS = 48
# The start of a password assignment, up to but excluding the opening quote.
PASSWORD_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|pwd)["']? ?[=:]>? ?"""
CANDIDATE_PATTERN = (
    r"(?<![A-Za-z0-9])(?:"
    # A private key through its END line (including headers and escapes) or the end of its Base64
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----))++-----END [A-Z ]{1,40}-----|[A-Za-z0-9+/=\s\\]++)"
    # A password, which may contain any symbol except its closing delimiter
    r"""|(?<=[=:"']|[=:] )"""
    rf"""(?:(?<={PASSWORD_ASSIGNMENT_PATTERN}")[^\s"]{{6,}}+|(?<={PASSWORD_ASSIGNMENT_PATTERN}')[^\s']{{6,}}+"""
    rf"""|(?<={PASSWORD_ASSIGNMENT_PATTERN})[^\s"',;&]{{6,}}+)"""
    # A long hex or Base64 string with up to three dot-separated segments
    r"|(?<![+/_-])[A-Za-z0-9+/_-]{16,}+(?:\.[A-Za-z0-9_-]{10,}+){0,2}={0,2}"
    # Any value after an equals sign, a colon or an arrow
    r"""|(?<=[=:]|[=:][ "']|[=:>] ["'])[^\s"'@,;:=/]{6,}+"""
    r")"
)

# Prefixes of well-known credential formats.
KNOWN_PREFIX_PATTERN = (
    r"^(AKIA|ASIA|AIza|eyJ|gh[opsu]_|github_pat_|glpat-|sk[-_]|xox[abp]-|-----BEGIN)"
)
# Keywords indicating a credential, a benign identifier and an example value, respectively.
SECRET_WORDS_PATTERN = "secret|token|passw|pwd|key|auth|bearer|credential"
BENIGN_WORDS_PATTERN = (
    "commit|sha|md5|hash|checksum|digest|integrity|uuid|version|name|path|url|file"
)
EXAMPLE_WORDS_PATTERN = "example|sample|dummy|placeholder|changeme|your|redacted|xxxx"
# Path patterns for config files and for tests, documentation and lock files.
CONFIG_PATH_PATTERN = (
    r"(?i)\.env|conf|settings|secret|credential|\.ya?ml$|\.ini$|\.properties$"
)
BENIGN_PATH_PATTERN = r"(?i)test|example|docs?/|readme|\.md$|lock|\.sum$"
# Words that are common in English and in source code.
DICTIONARY = tuple(
    """about access account admin and api application auth base buffer cache change class client
    code config connection content context controller create data database default delete document
    element enabled error event example exception factory false field file for format from function
    get handler here index input insert instance interface internal item key length list load local
    manager message method model module name none null number object option output page password
    path process project property provider public query read replace request required resource
    response result sample secret server service session set source state status stream string
    system table test text the this time token true type update user value version view with write
    your""".split()
)


@dataclass(frozen=True)
class SecretForest:
    """A random forest compiled to SQL over the feature array ``f``.

    ``dictionary`` is the word list used for the dictionary coverage feature.
    """

    sql: str
    dictionary: Sequence[str]

    @classmethod
    def train(
        cls,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        max_findings: int = 100_000,
        n_trees: int = 25,
        max_depth: int = 9,
    ) -> SecretForest:
        """Train on at most ``max_findings`` labelled findings, sampled by hash.

        Each finding has the candidate ``value``, the text ``before`` and ``after`` it, its ``path``
        and the ``is_secret`` label. Rows with a null value or label are dropped. If none remain,
        the model classifies every candidate as a secret.
        """
        columns = [col(name) for name in ("value", "before", "after", "path")]
        examples = (
            findings.dropna(subset=["value", "is_secret"])
            .orderBy(xxhash64(*columns))
            .limit(max_findings)
            .select(
                array_to_vector(_build_features(*columns, dictionary)).alias(
                    "features"
                ),
                col("is_secret").cast("double").alias("label"),
            )
        )
        classifier = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, seed=0
        )
        with storage.temporary_folder(
            findings.sparkSession, "secret-forest"
        ) as scratch:
            examples = storage.stage(examples, "examples", scratch)
            if examples.isEmpty():
                return cls("1D", dictionary)
            classifier.fit(examples).save(storage.join(scratch, "forest"))
            model_data = findings.sparkSession.read.parquet(
                storage.join(scratch, "forest", "data")
            )
            nodes = {
                (row.treeID, row.nodeData.id): row.nodeData
                for row in model_data.collect()
            }
        score_sum_sql = " + ".join(
            _tree_to_sql(nodes, tree_id, 0) for tree_id in range(n_trees)
        )
        return cls(f"({score_sum_sql}) / {n_trees}", dictionary)


def find_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
) -> DataFrame:
    """Find and classify all candidate secrets in ``text``.

    Returns ``doc_id``, the candidate's 0-based character offset ``start``, its ``length``, a
    ``preview`` of its first four characters (never the full value), the forest's ``score`` and
    ``is_secret``. The threshold is inclusive. Null or empty text has no candidates, a null path
    matches no path feature, and null ids are preserved. Duplicate rows are reported once. Other
    columns are ignored, and empty input produces an empty result.
    """
    candidates = _scan_documents(docs, forest, path_col).select(
        col("row.doc_id").alias("doc_id"),
        xxhash64("row.text", "path").alias("content"),
        posexplode_outer("parts").alias("number", "part"),
    )
    length = F.length("part.value").cast("long")
    spans = candidates.filter(length.isNotNull()).select(
        "doc_id",
        "content",
        "number",
        (F.length("part.gap") + length).alias("step"),
        length.alias("length"),
        substring("part.value", 1, 4).alias("preview"),
        "part.score",
    )
    end_offset = F.sum("step").over(
        Window.partitionBy("doc_id", "content").orderBy("number")
    )
    return spans.distinct().select(
        "doc_id",
        (end_offset - col("length")).alias("start"),
        "length",
        "preview",
        "score",
        (col("score") >= threshold).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path_col: str = "source",
    threshold: float = 0.5,
    mask: str = "[REDACTED]",
    length: str | None = None,
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``.

    If ``length`` names a column, it is updated with the new character count for redacted rows.
    All other data is preserved, including null texts and duplicate rows.
    """

    def is_secret(part: Column) -> Column:
        return part["score"] >= threshold

    def redact_part(part: Column) -> Column:
        return concat_ws(
            "", part["gap"], when(is_secret(part), mask).otherwise(part["value"])
        )

    masked = when(
        exists("parts", is_secret), array_join(transform("parts", redact_part), "")
    )
    updates = {"text": coalesce("masked", "row.text")}
    if length is not None:
        updates[length] = coalesce(F.length("masked"), col("row")[length])
    return unnest_columns(
        _scan_documents(docs, forest, path_col).withColumn("masked", masked), **updates
    )


def _scan_documents(docs: DataFrame, forest: SecretForest, path_col: str) -> DataFrame:
    """Return each input ``row`` with its text split into scored ``parts``.

    Each part has a ``gap`` of unmatched text, the candidate ``value`` after it and its ``score``.
    The last part has only a gap. ``parts`` is null if the text has no candidates.
    """
    rows = nest_columns(
        docs,
        path=col(path_col),
        value=regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0),
    )
    rows = rows.withColumn(
        "gap", when(size("value") > 0, split("row.text", CANDIDATE_PATTERN))
    )
    matches = arrays_zip(
        "value",
        "gap",
        array_prepend("value", "").alias("earlier_value"),
        F.slice("gap", 2, size("gap")).alias("next_gap"),
    )

    def build_finding(match: Column) -> Column:
        before = concat(match["earlier_value"], match["gap"])
        return struct(
            match["value"].alias("value"),
            right(before, lit(CONTEXT_CHARS)).alias("before"),
            left(match["next_gap"], lit(CONTEXT_CHARS)).alias("after"),
        )

    def extract_features(finding: Column) -> Column:
        context = finding["before"], finding["after"], col("path")
        return _build_features(finding["value"], *context, forest.dictionary)

    findings = transform(F.slice(matches, 1, size("value")), build_finding)
    return (
        rows.withColumn("features", transform(findings, extract_features))
        .withColumn("score", expr(f"transform(features, f -> {forest.sql})"))
        .select("row", "path", arrays_zip("gap", "value", "score").alias("parts"))
    )


def _build_features(
    value: Column,
    before: Column,
    after: Column,
    path: Column,
    dictionary: Sequence[str],
) -> Column:
    before, after = right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS))
    length = greatest(F.length(value), lit(1))
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def char_ratio(pattern: str) -> Column:
        return 1 - F.length(regexp_replace(value, pattern, "")) / length

    def transition_rate(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    def follows_keyword(keyword_pattern: str) -> Column:
        return before.rlike(
            rf"(?i)({keyword_pattern})[a-z0-9]{{0,4}} *\W{{1,6}}(is )?$"
        )

    features = [
        length,
        # Character class transitions, and vowel-consonant pairs as a proxy for pronounceability
        transition_rate("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        transition_rate("(?i)[a-z](?=[0-9])|[0-9](?=[a-z])"),
        transition_rate("(?i)[aeiou][b-df-hj-np-tv-z]"),
        char_ratio("[0-9]"),
        char_ratio("[A-Z]"),
        char_ratio("[0-9a-fA-F]"),
        char_ratio("[^a-zA-Z0-9]"),
        value.rlike(KNOWN_PREFIX_PATTERN),
        # Dictionary coverage
        char_ratio(f"(?i){dictionary_pattern}"),
        value.rlike(f"(?i){EXAMPLE_WORDS_PATTERN}"),
        # Path
        path.rlike(CONFIG_PATH_PATTERN),
        path.rlike(BENIGN_PATH_PATTERN),
        # Surrounding context
        follows_keyword(SECRET_WORDS_PATTERN),
        follows_keyword(BENIGN_WORDS_PATTERN),
        before.rlike(r"""[=:] ?["']?$"""),
        before.rlike(r"://[^\s/:]+:$") & after.startswith("@"),
        concat_ws(" ", before, after).rlike(f"(?i){EXAMPLE_WORDS_PATTERN}"),
    ]
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))


def _tree_to_sql(nodes: dict[tuple[int, int], Row], tree_id: int, node_id: int) -> str:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1):.6f}D"
    left_sql, right_sql = (
        _tree_to_sql(nodes, tree_id, child)
        for child in (node.leftChild, node.rightChild)
    )
    threshold = node.split.leftCategoriesOrThreshold[0]
    return (
        f"IF(f[{node.split.featureIndex}] <= {threshold!r}D, {left_sql}, {right_sql})"
    )
