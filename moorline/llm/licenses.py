"""License detection for the files in a directory tree, using only built-in Spark functions.

Passages containing legal terms are matched to templates by the cosine similarity of sparse TF-IDF vectors.
A file that declares no license inherits one from the nearest license file in its own or an ancestor directory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moorline.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from moorline.operators.joins import null_safe_join
from moorline.session import get_shuffle_partitions
from moorline.sources.scratch import materialize

# Assigned to a license file that matches no template. It still overrides licenses in ancestor directories.
UNRECOGNISED = "NOASSERTION"

# Words in a phrase may be separated by a line break and a comment marker.
_LEGAL_TERMS_PATTERN = (
    r"(?i)licen[cs]e|copyright|permission|redistribut|released\W{1,8}under|rights\W{1,8}reserved|public\W{1,8}domain"
    r"|cc0\W"
)
_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)(-[\w.-]+|\.(txt|md|rst|lesser))?$"
)

# Paragraphs end at lines without a letter or digit, including empty comment lines.
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n"
_SENTENCE_END = r"\n|(?<=[.!?]) +(?=\p{Lu})"
# A file may contain several licenses. A section ends after an all-caps disclaimer or before the next copyright notice.
_SECTION_END = rf"(?<=\p{{Lu}}{{4}}\.\r?){_PARAGRAPH_END}|{_PARAGRAPH_END}(?=(?i)\W{{0,20}}copyright[\Wc]{{1,8}}\d)"

# At or above this similarity, a section is considered to contain the license itself, not just some of its wording.
_HIGH_CONFIDENCE_COSINE = 0.8


def match_templates(
    passages: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Return the ``digest``, best ``license`` and ``cosine`` for each distinct ``passage`` that matches a template.

    Terms are word unigrams and bigrams. IDF is computed over the licenses rather than the corpus, so a
    passage's score is independent of the corpus. Out-of-vocabulary terms get the minimum IDF.
    """
    weights = _template_weights(passages.sparkSession, templates)
    # Safe to broadcast: both tables are bounded by the size of the templates, which are passed in as literals.
    idf_lookup = F.broadcast(weights.select("term", "idf").distinct())
    postings = F.broadcast(weights.select("term", "license", "template", "unit_weight"))

    distinct_passages = (
        passages.select("passage")
        .distinct()
        .select(F.md5("passage").alias("digest"), "passage")
    )
    # Every aggregation below groups within a passage, so partitioning by digest avoids shuffling its terms.
    partitioned = distinct_passages.repartition(
        get_shuffle_partitions(passages.sparkSession), "digest"
    )
    terms = _term_frequencies(partitioned, ["digest"]).join(idf_lookup, "term", "left")
    terms = terms.selectExpr("digest", "term", "tf * coalesce(idf, 1) AS weight")
    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("digest")))
    matched_terms = terms.withColumn("weight", F.col("weight") / l2_norm).join(
        postings, "term"
    )
    cosine = F.expr("round(sum(weight * unit_weight), 9) AS cosine")
    scored = (
        matched_terms.groupBy("digest", "license", "template")
        .agg(cosine)
        .filter(F.col("cosine") >= min_cosine)
    )
    return _select_best_match(scored, ["digest"])


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_cosine: float = 0.6,
) -> DataFrame:
    """Return the ``license`` and supporting evidence for each row of ``doc_id``, ``path`` and ``text``.

    ``cosine`` is the match similarity and ``declared_in`` is the path of the declaring file. ``origin`` is
    ``license_file``, ``header`` (a notice anywhere in the file itself) or ``inherited``. A file's license is its
    first high-confidence match; any others, such as those of vendored code, are listed in ``bundled``. Otherwise
    the most similar match is used, with ties broken by name. All five columns are null if no license applies.

    Paths are slash-separated. A file with a null path neither inherits nor propagates a license, and one with
    null or empty text declares none. Duplicate rows and rows with null ids are preserved.
    """
    directory_expr = "filter(split(regexp_replace(path, '(^|/)[^/]*$', ''), '/'), name -> name NOT IN ('', '.'))"
    file_info = files.select(
        "doc_id",
        "path",
        F.expr(f"{directory_expr} AS directory"),
        F.coalesce(
            F.col("path").rlike(_LICENSE_FILE_PATTERN) & (F.trim("text") != ""),
            F.lit(False),
        ).alias("is_license_file"),
        F.when(F.col("text").rlike(_LEGAL_TERMS_PATTERN), F.col("text")).alias(
            "legal_text"
        ),
    )
    file_info = materialize(
        file_info.withColumn("row", F.monotonically_increasing_id())
    )

    passages = _extract_passages(file_info)
    matches = match_templates(passages, templates, min_cosine)
    section_matches = null_safe_join(
        passages.select("row", "section", F.md5("passage").alias("digest")),
        matches,
        ["digest"],
    )
    declared = file_info.drop("legal_text").join(
        materialize(_resolve_declared_licenses(section_matches)), "row", "left"
    )
    fallback_license = F.when(F.col("is_license_file"), UNRECOGNISED)
    declared = declared.withColumn("license", F.coalesce("license", fallback_license))

    with_inherited = null_safe_join(
        declared, _nearest_license_files(declared, file_info), ["directory"], "left"
    )
    origin_expr = "if(is_license_file, 'license_file', 'header')"
    declared_expr = f"struct(license, cosine, {origin_expr} AS origin, path AS declared_in, bundled)"
    resolved_expr = f"if(license IS NULL, inherited, {declared_expr}) AS verdict"
    return with_inherited.selectExpr("doc_id", "path", resolved_expr).select(
        "doc_id", "path", "verdict.*"
    )


def _extract_passages(file_info: DataFrame) -> DataFrame:
    """Extract each ``section``'s paragraphs and sentences containing legal terms, plus those paragraphs concatenated."""

    def split_legal_text(delimiter: str) -> Column:
        return F.filter(
            F.split("legal_text", delimiter),
            lambda part: part.rlike(_LEGAL_TERMS_PATTERN),
        )

    split_cols = {
        "paragraphs": split_legal_text(_PARAGRAPH_END),
        "sentences": split_legal_text(_SENTENCE_END),
    }
    passages_expr = "array_distinct(concat(paragraphs, sentences, array(array_join(paragraphs, ' '))))"
    sections = file_info.select(
        "row",
        F.posexplode(F.split("legal_text", _SECTION_END)).alias(
            "section", "legal_text"
        ),
    )
    legal_sections = sections.filter(
        F.col("legal_text").rlike(_LEGAL_TERMS_PATTERN)
    ).withColumns(split_cols)
    return legal_sections.selectExpr(
        "row", "section", f"explode({passages_expr}) AS passage"
    )


def _term_frequencies(passages: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the sublinear ``tf`` of each ``term``, stripping a trailing ``.0`` from version numbers."""
    words = F.regexp_extract_all(
        F.lower("passage"), F.lit(r"(\p{L}+|\d+(?:\.[1-9]\d*)?)(?:\.0\b)?")
    )
    bigrams_expr = "zip_with(words, slice(words, 2, size(words)), (first, second) -> first || ' ' || second)"
    terms = passages.withColumn("words", words).selectExpr(
        *keys, f"explode(words || array_compact({bigrams_expr})) AS term"
    )
    return terms.groupBy(*keys, "term").agg(F.expr("1 + ln(count(*)) AS tf"))


def _template_weights(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    entries = [
        (name, text)
        for name, texts in templates.items()
        for text in [*texts, f"SPDX-License-Identifier: {name}"]
    ]
    columns = (
        F.lit(list(values)).alias(name)
        for name, values in zip(("license", "passage"), zip(*entries))
    )
    template_rows = spark.range(1, numPartitions=1).select(
        F.posexplode(F.arrays_zip(*columns)).alias("template", "entry")
    )
    terms = _term_frequencies(
        template_rows.select("template", "entry.*"), ["license", "template"]
    )
    licenses_with_term = F.size(
        F.collect_set("license").over(Window.partitionBy("term"))
    )
    terms = terms.withColumn(
        "idf", 1 + F.ln((1 + len(templates)) / (1 + licenses_with_term))
    )
    l2_norm = F.sqrt(
        F.sum(F.expr("pow(tf * idf, 2)")).over(Window.partitionBy("template"))
    )
    return materialize(terms.withColumn("unit_weight", F.expr("tf * idf") / l2_norm))


def _match_sort_keys() -> list[Column | str]:
    """Return sort keys that rank named licenses first, then by descending cosine similarity."""
    return [
        F.col("license").isin(ALL_RIGHTS_RESERVED, UNRECOGNISED),
        -F.coalesce("cosine", F.lit(0)),
        "license",
        "cosine",
    ]


def _select_best_match(
    matches: DataFrame, keys: list[str], *passthrough_cols: str
) -> DataFrame:
    sort_key = F.struct(*_match_sort_keys(), *passthrough_cols)
    output_cols = (f"best.{name}" for name in ("license", "cosine", *passthrough_cols))
    return (
        matches.groupBy(*keys)
        .agg(F.min(sort_key).alias("best"))
        .select(*keys, *output_cols)
    )


def _resolve_declared_licenses(section_matches: DataFrame) -> DataFrame:
    """Aggregate section matches into each ``row``'s primary ``license``, its ``cosine`` and any ``bundled`` licenses."""
    is_confident = (F.col("cosine") >= _HIGH_CONFIDENCE_COSINE) & (
        F.col("license") != ALL_RIGHTS_RESERVED
    )
    primary_match = F.min(
        F.struct(
            ~is_confident, F.when(is_confident, F.col("section")), *_match_sort_keys()
        )
    ).alias("own")
    confident_licenses = F.collect_set(F.when(is_confident, F.col("license"))).alias(
        "held"
    )
    files = (
        _select_best_match(section_matches, ["row", "section"])
        .groupBy("row")
        .agg(primary_match, confident_licenses)
    )
    return files.selectExpr(
        "row",
        "own.license",
        "own.cosine",
        "sort_array(array_remove(held, own.license)) bundled",
    )


def _nearest_license_files(declared: DataFrame, file_info: DataFrame) -> DataFrame:
    """Return each directory's inherited license, if any. It is resolved once per directory rather than per file."""
    license_files = declared.filter("is_license_file").withColumnRenamed(
        "directory", "above"
    )
    directory_licenses = _select_best_match(license_files, ["above"], "path", "bundled")
    ancestors_expr = "explode(transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))) AS above"
    ancestors = (
        file_info.select("directory")
        .dropna()
        .distinct()
        .selectExpr("directory", ancestors_expr)
    )
    inherited_expr = (
        "struct(license, cosine, 'inherited' AS origin, path AS declared_in, bundled)"
    )
    nearest = F.expr(f"max_by({inherited_expr}, size(above)) AS inherited")
    return (
        null_safe_join(ancestors, directory_licenses, ["above"])
        .groupBy("directory")
        .agg(nearest)
    )
