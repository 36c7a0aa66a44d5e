"""Hand-traced cases of the extraction rules, on small rows built here (made-up values)."""

import pytest
from blocks_builder import block, blocks_df
from pyspark.sql import functions as F

from berkas.functions.regions import tag_region
from berkas.operators import branches as BR
from berkas.operators import forms
from berkas.operators import headers as H
from berkas.operators import quality as Q
from berkas.operators import rosters as R
from berkas.operators.blocks import normalize_text
from conftest import data_dir


def test_region_is_longest_whole_word_first(spark):
    rows = [("Jalan Kelantan, Johor",), ("Taman Perakaunan",), ("no 1 NEGERI SEMBILAN",), (None,), ("",),
            ("Kuala Lumpur dan Selangor",), ("Sabah",)]
    df = spark.createDataFrame(rows, "a string").select(tag_region("a").alias("r"))
    assert [r.r for r in df.collect()] == ["Kelantan", None, "Negeri Sembilan", None, None, "Kuala Lumpur", "Sabah"]


def _grid(spark, rows):
    data = [("d", 1, 1, i + 1, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(
        data, "doc_key string, page int, table_order int, row_index int, raw_column_1_text string, "
              "raw_column_2_text string, raw_column_3_text string, raw_column_4_text string")


def test_branch_rows_follow_the_parsing_rules(spark):
    grid = _grid(spark, [
        ("1.", "PPM/A-1", "Melati", "Jalan 1, Selangor"),
        ("No. 02", "ppm/a-2", "Teratai", "Jalan Kelantan, Johor"),
        ("3. Melur - Jalan 2, Perak", "PPM/A-3", "", ""),
        ("4 PPM/A-4 Kenanga Jalan 9 Johor", "", "", ""),
        ("5", "A-5", "Cempaka", "Jalan Perakaunan"),
        ("1", "PPM/A-9", "Orkid", "Sabah"),
        ("Jumlah", "", "", ""),
    ])
    parsed = {r.row_index: r for r in BR.parse_branch_rows(grid).collect()}
    assert 7 not in parsed
    assert parsed[1].accepted and parsed[1].state == "Selangor"
    assert parsed[2].bil == "02" and parsed[2].state == "Kelantan" and parsed[2].accepted
    assert (parsed[3].nama_cawangan, parsed[3].alamat_cawangan, parsed[3].state) == ("Melur", "Jalan 2, Perak", "Perak")
    assert not parsed[4].accepted and parsed[4].leftover != ""
    assert parsed[5].reasons == ["Failed to determine state from address", "Failed to extract rujukan_ppm"]
    assert parsed[6].accepted and parsed[6].bil == "1"
    accepted = BR.branch_rows(BR.parse_branch_rows(grid))
    assert sorted(r.bil for r in accepted.collect()) == ["02", "1", "1", "3"]


def test_review_reason_texts(spark):
    grid = _grid(spark, [("4 PPM/A-4 Kenanga Jalan 9 Johor", "", "", ""), ("5", "A-5", "Cempaka", "Jalan Perakaunan")])
    parsed = BR.parse_branch_rows(grid)
    empty_lines = spark.createDataFrame([], "doc_key string, page int, top double, seq bigint, line_id string, "
                                            "line_text string, bil string, parsed_rujukan_ppm string, "
                                            "parsed_nama_cawangan string, parsed_alamat_cawangan string, state string")
    flagged = spark.createDataFrame([], "s3_path string, bil string, page_number int")
    review = {r.bil: r.reason for r in BR.branch_review_rows(BR.review_candidates(parsed, empty_lines), flagged).collect()}
    assert review["5"] == "Failed to determine state from address, Failed to extract rujukan_ppm"
    assert review["4"].startswith("Concatenated Row, ")
    assert "," in review["4"] and ", " not in review["4"][len("Concatenated Row, "):]


def test_orphan_line_and_its_review_row(spark):
    rows = [
        block("d", 0, "p1", "PAGE", children=["l1", "l2"], confidence=None),
        block("d", 1, "l1", "LINE", text="7. PPM/A-7 Mawar, Jalan 1 Kedah", top=0.2),
        block("d", 2, "l2", "LINE", text="Senarai cawangan", top=0.1),
    ]
    blocks = blocks_df(spark, rows)
    structure = BR.table_structure(blocks)
    lines = BR.orphan_lines(blocks, structure).collect()
    assert len(lines) == 1
    o = lines[0]
    assert (o.bil, o.parsed_rujukan_ppm, o.parsed_nama_cawangan, o.parsed_alamat_cawangan, o.state) == (
        "7", "PPM/A-7 Mawar", ",", "Jalan 1 Kedah", "Kedah")
    parsed = BR.parse_branch_rows(BR.branch_grid(structure))
    flagged = spark.createDataFrame([], "s3_path string, bil string, page_number int")
    review = BR.branch_review_rows(BR.review_candidates(parsed, BR.orphan_lines(blocks, structure)), flagged).collect()
    assert [r.reason for r in review] == ["Failed to extract from table, "]
    assert review[0].row_index is None and review[0].raw_column_1_text == o.line_text


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.read.parquet(data_dir("sf0.001") + "/header_aliases.parquet")


def _headers(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "header string")


def test_fuzzy_header_tiers(spark, aliases):
    got = {r.header: r for r in H.match_headers_fuzzy(
        _headers(spark, ["L/P", "Alamat Majikan", "Pekerjaan dan Alamat Majikan", "No.", "Jawatn", "Bil", ""]),
        aliases).collect()}
    assert (got["L/P"].field, got["L/P"].score, got["L/P"].tier) == ("jantina", 100.0, 1)
    assert got["Alamat Majikan"].field == "majikan"
    assert got["Pekerjaan dan Alamat Majikan"].field == "pekerjaan"
    assert got["No."].field == "no_kp"
    assert got["Jawatn"].field == "jawatan" and got["Jawatn"].score == pytest.approx(92.307692, abs=1e-4)
    assert got["Jawatn"].tier == 3
    assert got["Bil"].field is None and got[""].field is None


def test_token_sort_and_first_hit_headers(spark, aliases):
    ts = {r.header: (r.field, r.score) for r in H.match_headers_token_sort(
        _headers(spark, ["Nama Majikan", "Penuh Nama", "jawatan", "xyz"]), aliases).collect()}
    assert ts["Nama Majikan"] == ("MAJIKAN", 100.0)
    assert ts["Penuh Nama"] == ("NAMA", 95.0)
    assert ts["jawatan"] == ("JAWATAN", 100.0)
    assert ts["xyz"] == (None, None)
    fh = {r.header: r.field for r in H.match_headers_first_hit(
        _headers(spark, ["Nama dan Alamat", "Tempat Lahir", "Alamat Majikan", "Bil"]), aliases).collect()}
    assert fh == {"Nama dan Alamat": "name", "Tempat Lahir": "dob", "Alamat Majikan": "employer", "Bil": None}


def test_cell_cleaning(spark):
    df = spark.createDataFrame([(" a \n b ",), ("Ahli  Satu\nTandatangan\n",), ("Photocopy",), ("x" * 201,), ("",)], "t string")
    content, lines = normalize_text("t")
    cleaned, n = R.strip_boilerplate("t")
    got = df.select(content.alias("c"), lines.alias("l"), cleaned.alias("k"), n.alias("n")).collect()
    assert (got[0].c, got[0].l) == ("a b", 2)
    assert (got[1].k, got[1].n) == ("Ahli Satu", 1)
    assert (got[2].k, got[2].n) == ("", 0)
    assert (got[3].k, got[3].n) == ("", 0)
    assert (got[4].c, got[4].l) == ("", 0)


def test_roster_rows_rule(spark):
    cells = [
        # table 1 header: Bil, Jawatan, Nama
        ("d", 1, 1, 1, 1, 1, "Bil", 99.0), ("d", 2, 1, 1, 1, 2, "Jawatan", 99.0), ("d", 3, 1, 1, 1, 3, "Nama", 99.0),
        ("d", 4, 1, 1, 2, 1, "1", 10.0), ("d", 5, 1, 1, 2, 2, "Pengerusi", 95.0), ("d", 6, 1, 1, 2, 3, "Ahli Satu", 73.0),
        ("d", 7, 1, 1, 3, 1, "2", 99.0), ("d", 8, 1, 1, 3, 2, "Bendahari", 95.0), ("d", 9, 1, 1, 3, 3, "Ahli Dua", 72.5),
        ("d", 10, 1, 1, 4, 1, "3", 99.0), ("d", 11, 1, 1, 4, 2, "Setiausaha", 95.0), ("d", 12, 1, 1, 4, 3, "", 90.0),
        ("d", 13, 1, 1, 5, 1, "4", 99.0), ("d", 14, 1, 1, 5, 2, "AJK", 95.0),
        ("d", 15, 2, 2, 1, 1, "Bil", 99.0), ("d", 16, 2, 2, 1, 2, "Jawatan", 99.0), ("d", 17, 2, 2, 1, 3, "Nama", 99.0),
        ("d", 18, 3, 3, 1, 1, "5", 99.0), ("d", 19, 3, 3, 1, 2, "AJK", 88.0), ("d", 20, 3, 3, 1, 3, "Ahli Lima", 91.0),
    ]
    df = spark.createDataFrame(cells, "doc_key string, seq bigint, page int, table_no int, row_index int, "
                                      "col_index int, content string, confidence double")
    fields = spark.createDataFrame([("Bil", None), ("Jawatan", "jawatan"), ("Nama", "nama")], "header string, field string")
    rows = R.roster_rows(R.mapped_cells(df, fields))
    accepted = {(r.table_no, r.row_index): r.confidence_score for r in R.accepted_members(rows).collect()}
    assert accepted == {(1, 2): 73.0, (1, 4): 90.0, (3, 1): 88.0}
    rejects = {(r.table_no, r.row_index): (r.confidence_score, r.missing) for r in R.roster_rejects(rows).collect()}
    assert rejects == {(1, 3): (72.5, []), (1, 5): (95.0, ["nama"])}
    assert [(r.table_no, r.row_index) for r in R.repeated_headers(rows).collect()] == [(2, 1)]


def test_document_gate_and_reports(spark):
    docs = [("k1", 79.5, 3, 1), ("k2", 80.0, 3, 0), ("k3", 92.0, 2, 1), ("k4", 84.5, 0, 2), ("k5", 85.0, 0, 0), ("k6", 99.0, 0, 0)]
    d = spark.createDataFrame([(k, "P") for k, *_ in docs], "doc_key string, party_name string")
    jobs = spark.createDataFrame([(k, "SUCCEEDED", None) for k, *_ in docs], "doc_key string, job_status string, status_message string")
    conf = spark.createDataFrame([(k, c) for k, c, *_ in docs], "doc_key string, confidence double")
    acc = spark.createDataFrame([(k,) for k, _, a, _ in docs for _ in range(a)], "doc_key string")
    rev = spark.createDataFrame([(k,) for k, _, _, r in docs for _ in range(r)], "doc_key string")
    skip = spark.createDataFrame([("k6",)], "s3_path string")
    out = {r.doc_key: r for r in Q.document_outcomes(d, jobs, conf, acc, rev, skip).collect()}
    assert out["k1"].outcome == "failed" and out["k1"].reason == "Overall extraction confidence (79.50%) below threshold (80.0%)"
    assert not out["k1"].saves_rows and not out["k1"].saves_review
    assert out["k2"].outcome == "full" and out["k3"].outcome == "partial"
    assert out["k4"].outcome == "failed" and out["k4"].reason == "No data extracted." and out["k4"].saves_review
    assert out["k5"].reason.startswith("High confidence but")
    assert out["k6"].outcome == "skipped"
    outcomes = Q.document_outcomes(d, jobs, conf, acc, rev, skip)
    party = Q.party_summary(outcomes).collect()[0]
    assert (party.documents, party.accepted_rows, party.review_rows) == (6, 8, 4)
    assert party.data_quality == pytest.approx(66.6667, abs=1e-3) and party.quality_band == "fair"
    assert party.success_rate == pytest.approx(33.3333, abs=1e-3) and party.success_band == "low"
    run = Q.run_summary(outcomes).collect()[0]
    assert (run.saved_rows, run.saved_review_rows, run.with_review, run.partial) == (5, 3, 2, 1)


def test_form_answer_resolution(spark):
    q = "What is Nama Pertubuhan?"
    rows = [
        # skc document: [A] then [B, C] -> joined; pendaftaran-like field: a second list overwrites
        block("s1", 0, "q1", "QUERY", query=q, answers=["a1"]), block("s1", 1, "a1", "QUERY_RESULT", text="A"),
        block("s1", 2, "q2", "QUERY", query=q, answers=["b1", "c1"]), block("s1", 3, "b1", "QUERY_RESULT", text="B"),
        block("s1", 4, "c1", "QUERY_RESULT", text="C"),
        # [A] then only a dangling id keeps A
        block("s2", 0, "q1", "QUERY", query=q, answers=["a1"]), block("s2", 1, "a1", "QUERY_RESULT", text="A"),
        block("s2", 2, "q2", "QUERY", query=q, answers=["zz"]),
        # an empty answer text is present
        block("s3", 0, "q1", "QUERY", query=q, answers=["a1"]), block("s3", 1, "a1", "QUERY_RESULT", text=""),
    ]
    from berkas.operators.blocks import query_answers

    answers = query_answers(blocks_df(spark, rows))
    vocab = spark.createDataFrame([("skc", q, "nama_pertubuhan", 1, True), ("x", q, "nama_pertubuhan", 1, False)],
                                  "family string, question_text string, field string, position int, joinable boolean")
    docs = spark.createDataFrame([(k, f) for k in ["s1", "s2", "s3"] for f in ["skc", "x"]], "doc_key string, family string")
    got = {(r.doc_key, r.family): (r.values.get("nama_pertubuhan"), r.missing)
           for r in forms.resolve_fields(answers, vocab, docs).collect()}
    assert got[("s1", "skc")] == ("B C", [])
    assert got[("s1", "x")] == (None, ["nama_pertubuhan"])
    assert got[("s2", "skc")] == ("A", []) and got[("s2", "x")] == ("A", [])
    assert got[("s3", "x")] == ("", [])


def test_committee_changes(spark):
    # made-up members of two parties over three roster years
    rows = [("A", "2019", "111"), ("A", "2019", "222"), ("A", "2021", "222"), ("A", "2021", "333"),
            ("A", "2023", "333"), ("A", "lama", "999"), ("B", "2020", "X-1"), ("B", "2020", None)]
    df = spark.createDataFrame(rows, "party_name string, tahun string, no_kp string")
    got = {(r.party_name, r.year): (r.previous_year, r.n_members, r.n_kept, r.n_new, r.n_left)
           for r in R.committee_changes(df).collect()}
    assert got == {
        ("A", 2019): (None, 2, 0, 2, 0),
        ("A", 2021): (2019, 2, 1, 1, 1),
        ("A", 2023): (2021, 1, 1, 0, 1),
        ("B", 2020): (None, 1, 0, 1, 0),
    }


def test_branch_region_changes(spark):
    # made-up stored branches of one party over three branch-list years
    rows = [
        (1, "P/Cawangan/KMC/2016/a.pdf", "PPM/1", "Johor"), (2, "P/Cawangan/KMC/2016/a.pdf", "ppm/2 ", "Johor"),
        (3, "P/Cawangan/KMC/2018/b.pdf", "PPM/2", "Johor"), (4, "P/Cawangan/KMC/2018/b.pdf", "PPM/3", "Johor"),
        (5, "P/Cawangan/KMC/2018/b.pdf", "PPM/9", None), (6, "P/Cawangan/KMC/2020/c.pdf", "PPM/9", None),
        (7, "P/Cawangan/KMC/lama/d.pdf", "PPM/7", "Johor"), (8, "P/Cawangan/KMC/2020/c.pdf", "", "Perak"),
    ]
    df = spark.createDataFrame(rows, "id bigint, s3_path string, rujukan_ppm string, state string")
    got = {(r.region, r.year): (r.previous_year, r.n_branches, r.n_kept, r.n_new, r.n_gone)
           for r in Q.branch_region_changes(df).collect()}
    assert got == {
        ("Johor", 2016): (None, 2, 0, 2, 0),
        ("Johor", 2018): (2016, 2, 1, 1, 1),
        (None, 2018): (2016, 1, 0, 1, 0),
        ("Johor", 2020): (2018, 0, 0, 0, 2),
        (None, 2020): (2018, 1, 1, 0, 0),
    }
