"""Properties that hold for generated odd texts (made-up strings)."""

from blocks_builder import block, blocks_df
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from berkas.operators import branches, rosters
from berkas.operators.blocks import normalize_text

GENERATED = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])

cell = st.lists(st.sampled_from(["1", "02", "bil", "No", ".", " ", "\t", "\xa0", "-", "PPM/", "A-3", "Melur", "Jalan", "Perak", "é", "名"]), max_size=8).map("".join)


@GENERATED
@given(st.lists(st.tuples(cell, cell, cell, cell), min_size=1, max_size=40))
def test_parsed_branches_come_from_their_row(spark, data):
    columns = ", ".join(f"raw_column_{i}_text string" for i in range(1, 5))
    grid = spark.createDataFrame([("d", 1, 1, i, *row) for i, row in enumerate(data)], f"doc_key string, page int, table_order int, row_index int, {columns}")
    for r in branches.parse_branch_rows(grid).collect():
        row = data[r.row_index]
        assert r.bil and r.bil in row[0]
        assert r.rujukan_ppm in row[1] or r.rujukan_ppm in row[0]
        assert r.nama_cawangan in row[2] or r.nama_cawangan in row[0]
        assert bool(r.reasons) == (not (r.state and r.rujukan_ppm and r.nama_cawangan and r.alamat_cawangan))


@GENERATED
@given(st.lists(st.lists(st.sampled_from(["Ahli", "Satu", " ", "\n", "\t", "\xa0", "cop", "x" * 120, "名"]), max_size=10).map("".join), min_size=1, max_size=60))
def test_cleaned_cells_are_clean(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    content, _ = normalize_text("t")
    kept, n = rosters.strip_boilerplate("t")
    for r in df.select("t", content.alias("content"), kept.alias("kept"), n.alias("n")).collect():
        assert r.content == " ".join(r.content.split()) and r.content.replace(" ", "") == "".join(r.t.split())
        lines = r.kept.split("\n") if r.kept else []
        assert len(lines) == r.n and all(line == " ".join(line.split()) and "cop" not in line.lower() for line in lines)


QUESTIONS = ["Q name?", "Q address?", "Q other?"]
answer_lists = st.lists(st.sampled_from(["A", "B", "", None, "dangling"]), max_size=3)
queries = st.lists(st.tuples(st.sampled_from(QUESTIONS), answer_lists), max_size=6)


def resolve_python(qs):
    """Per field: last non-empty resolved list wins; one text is the value; several are
    joined for the joinable field, else missing."""
    fields = {"Q name?": ("name", True), "Q address?": ("address", False)}
    won = {}
    for q, answers in qs:
        if q not in fields:
            continue
        found = [a for a in answers if a != "dangling"]
        if found:
            won[fields[q]] = found
    values = {}
    for (field, joinable), found in won.items():
        if len(found) == 1:
            values[field] = found[0]
        elif joinable:
            values[field] = " ".join(a for a in found if a is not None)
    missing = [f for f in ("name", "address") if f not in values]
    return values, missing


@GENERATED
@given(st.lists(queries, min_size=1, max_size=30))
def test_form_resolution_matches_python(spark, docs):
    from berkas.operators import forms
    from berkas.operators.blocks import query_answers

    rows = []
    for i, qs in enumerate(docs):
        seq = 0
        for j, (q, answers) in enumerate(qs):
            ids = []
            for k, a in enumerate(answers):
                ids.append(f"zz{j}{k}" if a == "dangling" else f"a{j}{k}")
            rows.append(block(f"d{i}", seq, f"q{j}", "QUERY", query=q, answers=ids))
            seq += 1
            for k, a in enumerate(answers):
                if a != "dangling":
                    rows.append(block(f"d{i}", seq, f"a{j}{k}", "QUERY_RESULT", text=a))
                    seq += 1
        rows.append(block(f"d{i}", seq, "p", "PAGE"))
    vocab = spark.createDataFrame(
        [("f", "Q name?", "name", 1, True), ("f", "Q address?", "address", 2, False)],
        "family string, question_text string, field string, position int, joinable boolean")
    docs_df = spark.createDataFrame([(f"d{i}", "f") for i in range(len(docs))], "doc_key string, family string")
    got = {r.doc_key: (dict(r["values"]), list(r.missing))
           for r in forms.resolve_fields(query_answers(blocks_df(spark, rows)), vocab, docs_df).collect()}
    assert got == {f"d{i}": resolve_python(qs) for i, qs in enumerate(docs)}
