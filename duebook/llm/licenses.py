"""License detection for the files in a source tree.

Notices are matched to templates by cosine similarity of sparse TF-IDF vectors over unigrams and
bigrams. A file without its own notice inherits from the nearest enclosing folder with a license
file. File contents are read once and never shuffled, and notices are deduplicated before scoring.

Uses only built-in Spark functions.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    expr,
    greatest,
    lit,
    log,
    size,
    split,
    try_element_at,
    xxhash64,
)

from duebook.functions.sql import (
    first_non_null,
    literal,
    literal_list,
    aliased_columns,
    with_bindings,
)
from duebook.llm.frames import checkpoint_and_release, text_or_empty, pack_row_struct
from duebook.llm.license_templates import ALL_RIGHTS_RESERVED, built_in_templates
from duebook.llm.spotsigs import ANCHORS, STOP_WORDS
from duebook.operators.joins import fits_broadcast, broadcast_or_salted_join

# SPDX value for a license that could not be determined.
UNKNOWN_LICENSE = "NOASSERTION"

ADDED_COLUMNS = ("license", "similarity", "basis", "license_path")

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][\w-]+)?(\.(txt|md|rst|lesser))?$"
)

# A paragraph ends at a line with no words; a comment block ends at a line with no comment prefix.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
_COMMENT_BREAK_PATTERN = r"\n(?![ \t]*(#|//|\*|--|;|%))"

# The "v." before a version number is not a sentence boundary.
_SENTENCE_BREAK_PATTERN = r"[.!?](?<!\bv\.)\s+|[。！？]"

# Years and holders are irrelevant, so they are stripped up to the sentence end or license terms.
_COPYRIGHT_PATTERN = r"(copyright *(\(c\)|©|(?=\d{4}))|©)"

# Ends a copyright statement in a template. Files use a pattern built from the templates instead.
_NEXT_CLAUSE_PATTERN = r"all rights|[,;] +\p{L}"

_WORD_PATTERN = r"\p{L}+|\d+(\.\d+)?"

# Unigram and bigram hashes of ``words``.
_TERM_HASHES_EXPR = """concat(
    transform(words, word -> xxhash64(word)),
    transform(slice(words, 2, size(words)), (word, at) -> xxhash64(words[at], word)))"""

_BIGRAMS_EXPR = "transform(slice(words, 2, size(words)), (w, at) -> struct(words[at] AS word, w AS next))"
_SINGLE_WORD_EXPR = "IF(size(words) = 1, words, NULL)"

# Upper bound on the error from rounding similarities to six decimal places.
_ROUNDING_TOLERANCE = 1e-6

# A license grant outranks a bare "All rights reserved", which often precedes one.
_IS_GRANT = f"license != '{ALL_RIGHTS_RESERVED}' AND license != '{UNKNOWN_LICENSE}'"

# Next, a full-passage match outranks a partial one, which may only mention a license.
_MATCH_RANK_FIELDS = f"{_IS_GRANT}, is_whole, similarity, license"


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Detect the license of each file from its ``path`` and ``text`` columns.

    ``templates`` holds (license ID, text) pairs and defaults to the built-in templates. Candidate
    notices are every line, sentence, paragraph and comment block, plus the full text of a license
    file. As a fallback, a run of template wording embedded in other text can match, provided it is
    at least as long as the template.

    ``basis`` is ``license file``, ``header`` or ``inherited``, and ``license_path`` is the file
    that declares the license. All added columns are null if no license is found. A license file
    that matches no template assigns ``NOASSERTION`` to its folder. Ties go to the license and path
    that sort last.

    Outside license files, a single word matches a longer template only if it is on its own line and
    has the same case as in a template: ``MIT`` matches, but the German ``Mit`` does not.

    Null or empty text has no notice, and files with a null path do not inherit a license. All rows
    are preserved, including duplicates. ``text`` is dropped, input columns named in
    ``ADDED_COLUMNS`` are replaced, and all other columns are preserved.
    """
    templates_df = _build_template_df(
        files_df.sparkSession, templates or built_in_templates()
    )
    clause_pattern = _build_template_pattern(templates_df)
    scanned_df = checkpoint_and_release(
        _scan(files_df, templates_df, clause_pattern, min_similarity)
    )
    notices_df = scanned_df.selectExpr("file", "explode(notices) AS notice")
    key_columns = aliased_columns(
        notice_id="xxhash64(notice)", is_whole="notice.room IS NULL"
    )
    notices_df = notices_df.select("*", *key_columns)
    matches_df = _match_templates(
        checkpoint_and_release(
            notices_df.selectExpr("notice_id AS id", "notice.*").distinct()
        ),
        templates_df,
        clause_pattern,
        min_similarity,
    )
    best_matches_df = (
        broadcast_or_salted_join(
            notices_df.drop("notice"),
            checkpoint_and_release(matches_df),
            ["notice_id"],
            ["file"],
            "inner",
        )
        .groupBy("file")
        .agg(*aliased_columns(best=f"max(struct({_MATCH_RANK_FIELDS}))"))
        .select("file", "best.license", "best.similarity", "best.is_whole")
    )
    classified_df = broadcast_or_salted_join(
        scanned_df.drop("notices"),
        checkpoint_and_release(best_matches_df),
        ["file"],
        ["path"],
    ).withColumn(
        "license",
        expr(f"coalesce(license, IF(is_license_file, '{UNKNOWN_LICENSE}', NULL))"),
    )
    basis = "IF(is_license_file, 'license file', 'header')"
    declared_license = f"struct(license, similarity, {basis} AS basis, path)"
    resolved_license = expr(
        f"IF(license IS NULL, inherited, {declared_license})"
    ).alias("verdict")
    return (
        broadcast_or_salted_join(
            classified_df,
            checkpoint_and_release(_resolve_folder_licenses(classified_df)),
            ["folder"],
            ["file"],
        )
        .select("row", resolved_license)
        .selectExpr(
            "row.*",
            "verdict.license",
            "verdict.similarity",
            "verdict.basis",
            "verdict.path AS license_path",
        )
    )


def _scan(
    files_df: DataFrame,
    templates_df: DataFrame,
    clause_pattern: str,
    min_similarity: float,
) -> DataFrame:
    """Extract each file's ``folder`` (an array of path segments) and candidate ``notices``.

    A notice's ``room``, if not null, is the maximum word count of the templates it can match.
    """
    text = text_or_empty()
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    is_license_file = (
        try_element_at(path_parts, lit(-1))
        .rlike(_LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
    )
    scanned_df = files_df.select(
        pack_row_struct(files_df, ["text", *ADDED_COLUMNS]),
        xxhash64("path", text).alias("file"),
        "path",
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias("folder"),
        is_license_file.alias("is_license_file"),
        text.alias("text"),
    )
    notices = expr(
        _extract_candidate_notices(templates_df, clause_pattern, min_similarity)
    )
    return scanned_df.withColumn("notices", notices).drop("text")


def _extract_candidate_notices(
    templates_df: DataFrame, clause_pattern: str, min_similarity: float
) -> str:
    """Return SQL that extracts candidate blocks, sentences and bigram runs from ``text``."""

    def split_on(*patterns: str) -> str:
        return f"concat({', '.join(f'split(text, {literal(pattern)})' for pattern in patterns)})"

    blocks = split_on(r"\n", _PARAGRAPH_BREAK_PATTERN, _COMMENT_BREAK_PATTERN)
    blocks = f"array_union({blocks}, IF(is_license_file, array(text), array()))"
    delimiters = (
        f"{_SENTENCE_BREAK_PATTERN}|{pattern}"
        for pattern in (r"\n", _PARAGRAPH_BREAK_PATTERN)
    )
    sentences = f"array_distinct({split_on(*delimiters)})"
    required_words = (
        literal_list(_get_required_words(templates_df, min_similarity)) or "NULL"
    )
    has_required_word = f"exists(words, word -> word IN ({required_words}))"
    prefilter = (
        f"{has_required_word} AND {_build_overlap_filter(templates_df, min_similarity)}"
    )
    is_candidate = with_bindings(prefilter, words=_tokenize("passage", clause_pattern))
    cased_words = _build_in_list(
        templates_df, f"regexp_extract_all(text, r'{_WORD_PATTERN}', 0)"
    )
    has_cased_match = f"exists(regexp_extract_all(passage, r'{_WORD_PATTERN}', 0), word -> word IN ({cased_words}))"
    word_count = f"size({_tokenize('passage', clause_pattern)})"
    has_context = f"is_license_file OR {word_count} > 1"
    word_limits = {
        f"filter({blocks}, passage -> {is_candidate})": f"IF({has_context} OR {has_cased_match}, NULL, 1)",
        f"filter({sentences}, passage -> {is_candidate})": f"IF({has_context}, NULL, 1)",
        _extract_bigram_runs(templates_df): word_count,
    }
    notice_arrays = (
        f"transform({passages}, passage -> struct(passage AS text, {word_limit} AS room))"
        for passages, word_limit in word_limits.items()
    )
    # A passage's words all occur in the full text, unless copyright stripping splits a word.
    may_have_notice = (
        f"{has_required_word} OR contains(plain, 'copyright') OR contains(plain, '©')"
    )
    return with_bindings(
        f"IF({may_have_notice}, array_distinct(concat({', '.join(notice_arrays)})), array())",
        plain=_normalize_text("text"),
        words=f"regexp_extract_all(plain, r'{_WORD_PATTERN}', 0)",
    )


def _extract_bigram_runs(templates_df: DataFrame) -> str:
    """Return SQL that extracts runs of ``words`` in which every bigram occurs in a template."""
    bigram_hashes = _collect_distinct(
        templates_df,
        f"transform({_BIGRAMS_EXPR}, pair -> xxhash64(pair.word, pair.next))",
    )
    single_words = _build_in_list(templates_df, _SINGLE_WORD_EXPR)
    in_run = f"joined[at] OR get(joined, at + 1) OR word IN ({single_words})"
    delimited_word = r"concat(IF(joined[at], ' ', '\n'), word)"
    is_template_bigram = _is_in_hashes(
        "xxhash64(get(words, at - 1), word)", bigram_hashes
    )
    return with_bindings(
        r"array_remove(array_distinct(split(array_join(pieces, ''), '\n')), '')",
        joined=f"transform(words, (word, at) -> {is_template_bigram})",
        pieces=f"transform(words, (word, at) -> IF({in_run}, {delimited_word}, NULL))",
    )


def _build_template_pattern(templates_df: DataFrame) -> str:
    """Return a regex matching "all rights", any template bigram or any single-word template."""
    successors = defaultdict(list)
    for word, next_word in _collect_distinct(templates_df, _BIGRAMS_EXPR):
        successors[re.escape(word)].append(re.escape(next_word))
    bigram_patterns = (
        rf"{word}[^\p{{L}}\d]*(?:{'|'.join(next_words)})"
        for word, next_words in successors.items()
    )
    alternatives = [
        "all rights",
        *bigram_patterns,
        *map(re.escape, _collect_distinct(templates_df, _SINGLE_WORD_EXPR)),
    ]
    return rf"(?<![\p{{L}}\d])(?:{'|'.join(alternatives)})(?!\p{{L}})"


def _collect_distinct(templates_df: DataFrame, array_expr: str) -> list:
    """Collect the sorted distinct elements of an array over template ``text`` and ``words``."""
    values_df = templates_df.selectExpr(
        f"explode({with_bindings(array_expr, words=_tokenize('text'))})"
    )
    return sorted(value for (value,) in values_df.distinct().collect())


def _build_in_list(templates_df: DataFrame, words_expr: str) -> str:
    """Format template words as a SQL ``IN`` list, or ``NULL`` if empty (``IN ()`` is invalid)."""
    return literal_list(_collect_distinct(templates_df, words_expr)) or "NULL"


def _get_required_words(templates_df: DataFrame, min_similarity: float) -> list[str]:
    """Return prefilter words: a passage needs at least one to reach ``min_similarity``.

    Cosine similarity is bounded by the shared terms' fraction of the template's norm. Words are
    therefore selected from each template until its remaining terms fall below the threshold,
    preferring words already selected, then words that are rare in prose. The selection order
    affects only performance, not the matches.
    """
    rows = templates_df.selectExpr("license", _tokenize("text")).collect()
    term_counts = [
        (license_id, Counter([*zip(words), *pairwise(words)]))
        for license_id, words in rows
    ]
    license_terms = {
        (license_id, term) for license_id, counts in term_counts for term in counts
    }
    doc_freqs = Counter(term for _, term in license_terms)
    license_count = len({license_id for license_id, _ in rows})
    required_words = set()
    common_words = {*ANCHORS, *STOP_WORDS}
    for counts in sorted((counts for _, counts in term_counts), key=len):
        weights = {
            term: (1 + math.log(n)) * _idf(doc_freqs[term], license_count)
            for term, n in counts.items()
        }
        min_norm = (min_similarity - _ROUNDING_TOLERANCE) * math.hypot(
            *weights.values()
        )
        scores = {
            term[0]: len(term[0]) * weights[term] for term in weights if len(term) == 1
        }
        priorities = [
            (word in required_words, word not in common_words, scores[word], word)
            for word in scores
        ]
        for *_, word in sorted(priorities, reverse=True):
            if math.hypot(*weights.values()) < min_norm:
                break
            required_words.add(word)
            weights = {
                term: weight for term, weight in weights.items() if word not in term
            }
    return sorted(required_words)


def _idf(doc_freq: int, license_count: int) -> float:
    return math.log((1 + license_count) / (1 + doc_freq)) + 1


def _build_overlap_filter(templates_df: DataFrame, min_similarity: float) -> str:
    """Return a SQL predicate that a passage's ``words`` must satisfy to reach ``min_similarity``.

    Cosine similarity is bounded by the template terms' fraction of the passage's norm.
    Out-of-vocabulary terms are counted only once each, which can only loosen the bound.
    """
    license_count = templates_df.select("license").distinct().count()
    by_term = _compute_term_frequencies(templates_df).groupBy("term")
    doc_freqs_df = by_term.agg(count_distinct("license").alias("users"))
    terms_by_doc_freq = sorted(
        doc_freqs_df.groupBy("users").agg(collect_list("term")).collect()
    )
    vocabulary = [term for _, terms in terms_by_doc_freq for term in terms]

    def idf_literal(doc_freq: int) -> str:
        return f"{_idf(doc_freq, license_count)}D"

    idf_cases = (
        f"IF({_is_in_hashes('own.term', terms)}, {idf_literal(doc_freq)}, NULL)"
        for doc_freq, terms in terms_by_doc_freq
    )
    weight = f"own.tf * {first_non_null([*idf_cases, idf_literal(0)])}"
    return with_bindings(
        f"known > 0 AND sqrt(known) >= {min_similarity - _ROUNDING_TOLERANCE}D * sqrt(known + others)",
        hashes=_TERM_HASHES_EXPR,
        shared=_term_frequency_expr(
            f"filter(hashes, term -> {_is_in_hashes('term', vocabulary)})"
        ),
        known=f"aggregate(shared, 0D, (total, own) -> total + pow({weight}, 2))",
        others=f"(size(array_distinct(hashes)) - size(shared)) * pow({idf_literal(0)}, 2)",
    )


def _is_in_hashes(term_expr: str, hashes: Sequence[int]) -> str:
    return (
        f"{term_expr} IN ({', '.join(f'{value}L' for value in hashes)})"
        if hashes
        else "false"
    )


def _build_template_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    rows = ", ".join(
        f"({template_id}L, {literal_list(template)})"
        for template_id, template in enumerate(templates)
    )
    templates_df = spark.sql(f"VALUES {rows}").toDF("id", "license", "text")
    return templates_df.withColumn("word_count", expr(f"size({_tokenize('text')})"))


def _normalize_text(text_expr: str) -> str:
    return f"replace(lower({text_expr}), 'licenc', 'licens')"


def _tokenize(text_expr: str, clause_pattern: str = _NEXT_CLAUSE_PATTERN) -> str:
    """Return SQL that tokenizes text, stripping copyright statements up to ``clause_pattern``."""
    statement_pattern = rf"{_COPYRIGHT_PATTERN}.*?(?={clause_pattern}|\. |\n|$)"
    return f"regexp_extract_all(regexp_replace({_normalize_text(text_expr)}, r'{statement_pattern}', ' '), r'{_WORD_PATTERN}', 0)"


def _term_frequency_expr(terms_expr: str) -> str:
    """Return SQL that pairs each distinct ``term`` in an array with its sublinear ``tf``."""
    term_count = "coalesce(get(firsts, n + 1), size(terms)) - at"
    return with_bindings(
        f"transform(firsts, (at, n) -> struct(terms[at] AS term, 1 + ln({term_count}) AS tf))",
        terms=f"sort_array({terms_expr})",
        firsts="array_compact(transform(terms, (t, at) -> IF(t <=> get(terms, at - 1), NULL, at)))",
    )


def _compute_term_frequencies(
    texts_df: DataFrame, clause_pattern: str = _NEXT_CLAUSE_PATTERN
) -> DataFrame:
    """Return the sublinear term frequency ``tf`` of each unigram and bigram, hashed as ``term``."""
    tf_expr = with_bindings(
        _term_frequency_expr(_TERM_HASHES_EXPR), words=_tokenize("text", clause_pattern)
    )
    return texts_df.selectExpr("* EXCEPT (text)", f"inline({tf_expr})")


def _match_templates(
    notices_df: DataFrame,
    templates_df: DataFrame,
    clause_pattern: str,
    min_similarity: float,
) -> DataFrame:
    """Return each notice's best ``license`` match with ``similarity`` >= ``min_similarity``.

    IDF is computed over licenses rather than files, so one file never affects another's result.
    Out-of-vocabulary terms get the highest IDF and only increase the notice's norm. Cosine
    similarity is bounded by the in-vocabulary fraction of that norm, so most prose is pruned before
    it is compared with any template.
    """
    license_count = templates_df.select("license").distinct().count()
    idf = log((1 + license_count) / (1 + coalesce("users", lit(0)))) + 1
    terms_df = _compute_term_frequencies(templates_df)
    doc_freqs_df = terms_df.groupBy("term").agg(
        count_distinct("license").alias("users")
    )
    tfidf_df = terms_df.join(doc_freqs_df, "term").withColumn("weight", col("tf") * idf)
    template_norms_df = tfidf_df.groupBy("id").agg(
        *aliased_columns(norm="sqrt(sum(weight * weight))")
    )
    posting = "struct(id AS template, license, word_count, weight / norm AS unit)"
    index_df = checkpoint_and_release(
        tfidf_df.join(template_norms_df, "id")
        .groupBy("term", "users")
        .agg(*aliased_columns(postings=f"collect_list({posting})"))
    )
    index_df = broadcast(index_df) if fits_broadcast(index_df) else index_df

    def compute_tfidf(texts_df: DataFrame) -> DataFrame:
        joined_df = _compute_term_frequencies(texts_df, clause_pattern).join(
            index_df, "term", "left"
        )
        return joined_df.withColumn("weight", col("tf") * idf)

    sum_squares = "sum(weight * weight)"
    norm_columns = aliased_columns(
        length=f"sqrt({sum_squares})",
        known=f"sqrt({sum_squares} FILTER (WHERE users > 0))",
    )
    notice_norms_df = compute_tfidf(notices_df).groupBy("id").agg(*norm_columns)
    candidates_df = notices_df.join(
        notice_norms_df.filter(f"round(known / length, 6) >= {min_similarity}D"), "id"
    )
    return (
        compute_tfidf(candidates_df)
        .selectExpr(
            "id AS notice_id", "room", "weight / length AS weight", "inline(postings)"
        )
        .filter("room IS NULL OR word_count <= room")
        .groupBy("notice_id", "template", "license")
        .agg(*aliased_columns(similarity="round(sum(weight * unit), 6)"))
        .filter(col("similarity") >= min_similarity)
        .groupBy("notice_id")
        .agg(*aliased_columns(best="max(struct(similarity, license))"))
        .select("notice_id", "best.*")
    )


def _resolve_folder_licenses(classified_df: DataFrame) -> DataFrame:
    """Resolve ``inherited`` for each ``folder`` from the nearest license file at or above it."""
    folder_licenses_df = (
        classified_df.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(*aliased_columns(grant=f"max(struct({_MATCH_RANK_FIELDS}, path))"))
    )
    ancestors_df = (
        classified_df.filter("folder IS NOT NULL")
        .select("folder")
        .distinct()
        .selectExpr("folder", "explode(sequence(0, size(folder))) AS depth")
        .withColumn("ancestor", expr("slice(folder, 1, depth)"))
    )
    inherited_license = (
        "struct(grant.license, grant.similarity, 'inherited' AS basis, grant.path)"
    )
    return (
        broadcast_or_salted_join(
            ancestors_df,
            checkpoint_and_release(folder_licenses_df),
            ["ancestor"],
            ["folder"],
            "inner",
        )
        .groupBy("folder")
        .agg(*aliased_columns(inherited=f"max_by({inherited_license}, depth)"))
    )
