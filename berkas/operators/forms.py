"""Certificate forms: OCR question answers -> one validated row per document.

Every certificate family shares one code path; a family is only its question
vocabulary (``form_questions`` rows) and the column layout of its result table.

Resolution rules, per document and field:

* a QUERY sets the field its exact question text names; its answer list is the text
  of every ANSWER id found among the document's blocks, in id order;
* the last QUERY in block order with a non-empty list wins, so a later multi-answer
  replaces an earlier single answer;
* one text is the value (an empty or NULL text still counts as present); several texts
  count as missing unless the field is joinable, then they are joined by spaces.

A document missing any field of its family is rejected and lists the missing fields
in question order. All steps are per-document aggregations keyed by ``doc_key``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berkas import presets

def family_questions(questions: DataFrame, family: str | None = None) -> DataFrame:
    """Distinct ``(family, question_text)`` vocabulary rows, optionally of one family."""
    q = questions if family is None else questions.filter(F.col("family") == family)
    return q.dropDuplicates(["family", "question_text"]).select(
        "family", "question_text", "field", "position", "joinable"
    )


def form_answers(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Winning answer list per document and field, before validation.

    ``answers`` is the output of ``blocks.query_answers``. A question text found in the
    vocabulary (any family) names its field; an unknown one is its own field.
    """
    vocab = questions.groupBy("question_text").agg(F.min("field").alias("_field"))
    named = answers.join(vocab, answers.query_text == vocab.question_text, "left").select(
        "doc_key", "seq", F.coalesce("_field", "query_text").alias("field"), "answers"
    )
    win = named.filter(F.size("answers") > 0).groupBy("doc_key", "field").agg(
        F.max_by("answers", "seq").alias("answers")
    )
    return win.select(
        "doc_key", "field", "answers", F.size("answers").cast("int").alias("n_answers"),
        F.when(F.size("answers") == 1, F.get("answers", 0)).alias("value"),
    )


def resolve_fields(answers: DataFrame, questions: DataFrame, docs: DataFrame) -> DataFrame:
    """Per (document, family): resolved field values and the missing fields.

    ``docs`` holds ``doc_key, family``; ``questions`` the vocabulary of those families.
    Returns ``doc_key, family, values (map field -> value), missing (array, question
    order), n_found``. Documents without any answer get an empty map.
    """
    vocab = family_questions(questions)
    keyed = docs.select("doc_key", "family").distinct()
    hits = answers.filter(F.size("answers") > 0).join(keyed, "doc_key", "inner")
    hits = hits.join(
        vocab, (hits.family == vocab.family) & (hits.query_text == vocab.question_text), "inner"
    ).select("doc_key", hits.family, "field", "seq", "answers", "joinable")
    win = hits.groupBy("doc_key", "family", "field").agg(
        F.max_by(F.struct("answers", "joinable"), "seq").alias("w")
    )
    n = F.size("w.answers")
    present = (n == 1) | ((n > 1) & F.col("w.joinable"))
    value = F.when(n == 1, F.get("w.answers", 0)).otherwise(F.array_join("w.answers", " "))
    found = win.filter(present).groupBy("doc_key", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("field", value.alias("value")))).alias("values")
    )
    required = vocab.groupBy("family").agg(
        F.array_sort(F.collect_list(F.struct("position", "field"))).alias("_required")
    )
    out = keyed.join(found, ["doc_key", "family"], "left").join(
        F.broadcast(required), "family", "inner"
    )
    values = F.coalesce("values", F.create_map().cast("map<string,string>"))
    missing = F.transform(
        F.filter("_required", lambda r: ~F.map_contains_key(values, r["field"])),
        lambda r: r["field"],
    )
    return out.select(
        "doc_key", "family", values.alias("values"), missing.alias("missing"),
        (F.size("_required") - F.size(missing)).cast("int").alias("n_found"),
    )


def accepted_forms(resolved: DataFrame, docs: DataFrame, family: str) -> DataFrame:
    """Accepted documents of one family as rows of its result table layout."""
    ok = resolved.filter((F.col("family") == family) & (F.size("missing") == 0))
    meta = docs.filter(F.col("family") == family).select(
        "doc_key", "party_name", "year_directory", "filename", "party_id"
    )
    fields = [F.col("values")[f].alias(f) for f in presets.FORM_COLUMNS[family]]
    return meta.join(ok.select("doc_key", "values"), "doc_key", "inner").select(
        "doc_key", "party_name", "year_directory", "filename", "party_id", *fields
    )


def form_rejects(resolved: DataFrame) -> DataFrame:
    return resolved.filter(F.size("missing") > 0).select(
        "doc_key", "family", F.col("missing").alias("missing_fields"), "n_found"
    )


def width_limits(family: str) -> dict[str, int]:
    limits = dict(presets.FORM_WIDTHS)
    limits.update(presets.FORM_WIDTH_OVERRIDES.get(family, {}))
    return limits


def contract_violations(rows: DataFrame, family: str) -> DataFrame:
    """Columns of an accepted row that break the result table's widths or NOT NULL rules.

    Returns ``doc_key, family, violations`` for rows with at least one violation; the
    columns are listed in the table's column order.
    """
    limits = width_limits(family)
    checks = []
    for c in ["doc_key", "party_name", "year_directory", "filename", *presets.FORM_COLUMNS[family]]:
        bad = F.lit(False)
        if c in limits:
            bad = bad | F.coalesce(F.length(c) > limits[c], F.lit(False))
        if c in presets.FORM_NOT_NULL:
            bad = bad | F.col(c).isNull()
        checks.append(F.when(bad, F.lit(c)))
    v = F.array_compact(F.array(*checks))
    return rows.select("doc_key", F.lit(family).alias("family"), v.alias("violations")).filter(
        F.size("violations") > 0
    )


def enforce_contract(rows: DataFrame, family: str) -> tuple[DataFrame, DataFrame]:
    """Split accepted rows into (rows to save, violations); a violation fails the document."""
    bad = contract_violations(rows, family)
    return rows.join(bad.select("doc_key"), "doc_key", "left_anti"), bad


META_COLUMNS = ["doc_key", "party_name", "year_directory", "filename"]


def _by_family(build) -> F.Column:
    """One expression choosing, per row, the variant ``build(family)`` of its family."""
    expr = None
    for family in presets.FORM_COLUMNS:
        arm = build(family)
        expr = F.when(F.col("family") == family, arm) if expr is None else expr.when(F.col("family") == family, arm)
    return expr


def accepted_all(resolved: DataFrame, docs: DataFrame) -> DataFrame:
    """Accepted documents of every family in one pass: ``doc_key, family, party_name,
    party_id, year_directory, filename, fields`` where ``fields`` maps each column of the
    family's result table to its value."""
    ok = resolved.filter(F.size("missing") == 0).select("doc_key", "family", "values")
    meta = docs.select("doc_key", "family", "party_name", "party_id", "year_directory", "filename")
    rows = meta.join(ok, ["doc_key", "family"], "inner")

    def fields(family):
        cols = presets.FORM_COLUMNS[family]
        return F.map_from_arrays(F.array(*[F.lit(c) for c in cols]), F.array(*[F.col("values")[c] for c in cols]))

    return rows.select(
        "doc_key", "family", "party_name", "party_id", "year_directory", "filename", _by_family(fields).alias("fields"),
    )


def contract_violations_all(rows: DataFrame) -> DataFrame:
    """``doc_key, family, violations`` of accepted rows of every family (from
    ``accepted_all``), checked against each family's widths and NOT NULL columns."""

    def checks(family):
        limits = width_limits(family)
        out = []
        for c in [*META_COLUMNS, *presets.FORM_COLUMNS[family]]:
            value = F.col(c) if c in META_COLUMNS else F.col("fields")[c]
            bad = F.lit(False)
            if c in limits:
                bad = bad | F.coalesce(F.length(value) > limits[c], F.lit(False))
            if c in presets.FORM_NOT_NULL:
                bad = bad | value.isNull()
            out.append(F.when(bad, F.lit(c)))
        return F.array_compact(F.array(*out))

    return rows.select("doc_key", "family", _by_family(checks).alias("violations")).filter(F.size("violations") > 0)
