"""Registry vocabulary and thresholds of the Malaysian party filings.

Question texts and header aliases arrive as tables (``form_questions``,
``header_aliases``); what lives here are the fixed word lists, patterns, thresholds
and the column layouts of the result tables.
"""

from __future__ import annotations

# Malaysian states and federal territories, in matching priority: longest name first,
# then the order the registry lists them. Stored lower-case, shown in title case.
REGIONS = [
    "Negeri Sembilan", "Pulau Pinang", "Kuala Lumpur", "Terengganu", "Putrajaya", "Kelantan",
    "Selangor", "Sarawak", "Melaka", "Pahang", "Perlis", "Labuan", "Johor", "Kedah", "Perak", "Sabah",
]

# Branch-list header labels, expected in columns 1 to 4 of a header row.
BRANCH_HEADER_LABELS = ["bil.", "rujukan ppm", "nama cawangan", "alamat cawangan"]
BRANCH_HEADER_MIN_HITS = 3

# Branch-list patterns: serial and leftover of column 1, registry reference, and the
# cut between a branch name and its address when OCR merged them into one cell.
SERIAL_PATTERN = r"^\s*(?:bil|no)?\s*\.?\s*(\d+)\.?\s*(.*)?$"
REFERENCE_PATTERN = r"(PPM/[A-Z0-9\s\-\./]+(?:[\s-]*\d+)?)"
NAME_ADDRESS_CUT = r"\s+(?:-\s*)?"
# A loose OCR line that looks like a branch record: serial, reference, name, address.
ORPHAN_LINE_PATTERN = (
    r"^\s*(?:bil|no)?\s*\.?\s*(\d+)\.?\s*(PPM/[A-Z0-9\s\-\./]+(?:[\s-]*\d+)?)\s*(.*?)"
    r"(?:\s+-\s*|(?=\s*(?:PPM|[A-Z]{2,}))|\s*$)(.*)$"
)

# Branch-list review reasons.
REASON_STATE = "Failed to determine state from address"
REASON_MISSING = "Failed to extract "
REASON_CONCATENATED = "Concatenated Row, "
REASON_ORPHAN = "Failed to extract from table, "

# Branch-list document gate.
MIN_BRANCH_YEAR = 2015
DOC_CONFIDENCE_MIN = 80.0
DOC_CONFIDENCE_HIGH = 85.0
# Reason recorded when a confident document yields no accepted row.
HIGH_CONFIDENCE_NO_DATA = "High confidence but no row could be read in full; check the table's columns by eye"
NO_DATA = "No data extracted."

# Roster thresholds and messages.
ROSTER_MIN_CONFIDENCE = 73.0
ROSTER_REJECT_MESSAGE = "Missing mandatory fields or low confidence"
HEADER_FUZZY_MIN = 73.0
HEADER_TOKEN_SORT_MIN = 75.0
CELL_AUDIT_MIN_CONFIDENCE = 90.0
KEYWORD_LINE_MIN_CONFIDENCE = 90.0
PARTY_KEYWORDS = ["parti", "party"]

# Words that mark a signature, stamp or certification line in a roster cell.
BOILERPLATE_WORDS = [
    "tandatangan", "signature", "t/tangan", "t.t", "t/t", "cop", "stamp", "seal", "meterai",
    "disahkan", "pengesahan", "certified", "verified", "endorsed",
]
MAX_LINE_LENGTH = 200

# Text reflow: a new visual line starts when the top moves by more than this.
LINE_GAP = 0.015

# Tagged-text markers around tables, rows and cells.
TABLE_START, TABLE_END = "_starttblprefix", "_tblsuffix"
ROW_START, ROW_END = "_tr", "_tm"
CELL_START, CELL_END = "_td", "_tx"

# Certificate families: path shape and ledger type.
HEAD_OFFICE_FAMILIES = ["pendaftaran", "bendera", "undang", "alamat", "nama"]
BRANCH_FAMILIES = {"skc": "SKC", "skma": "SKMA", "skmn": "SKMN"}
LEDGER_TYPE = {
    "pendaftaran": "PENDAFTARAN", "bendera": "BENDERA", "undang": "UNDANG", "alamat": "ALAMAT",
    "nama": "NAMA", "skc": "ALAMAT", "skma": "ALAMAT", "skmn": "NAMA",
    "ajk": "AJK", "perlembagaan": "PERLEMBAGAAN",
}

# Field columns of each certificate result table, in table order.
FORM_COLUMNS = {
    "pendaftaran": ["nama_pertubuhan", "alamat_berdaftar", "nombor_pendaftaran", "tarikh_berkuatkuasa", "nombor_ppm"],
    "bendera": ["nama_pertubuhan", "alamat_berdaftar", "nombor_pendaftaran", "tarikh_berkuatkuasa", "nombor_ppm"],
    "undang": ["nama_pertubuhan", "alamat_berdaftar", "nombor_pendaftaran", "tarikh_berkuatkuasa", "nombor_ppm"],
    "alamat": ["alamat_asal", "alamat_baharu", "nombor_pendaftaran", "nama_pertubuhan", "tarikh_berkuatkuasa", "nombor_ppm"],
    "nama": ["nama_asal_pertubuhan", "nama_baharu_pertubuhan", "nombor_pendaftaran", "tarikh_berkuatkuasa", "nombor_ppm"],
    "skc": ["nama_pertubuhan", "nama_cawangan", "alamat_cawangan", "nombor_cawangan", "tarikh_berkuatkuasa", "nombor_ppm"],
    "skma": ["alamat_asal", "alamat_baharu", "nombor_pendaftaran", "nama_pertubuhan", "tarikh_berkuatkuasa", "nombor_ppm"],
    "skmn": ["nama_asal_pertubuhan", "nama_baharu_pertubuhan", "nombor_pendaftaran", "tarikh_berkuatkuasa", "nombor_ppm"],
}

# Malay month names, as dates on certificates spell them.
MONTHS = [
    "januari", "februari", "mac", "april", "mei", "jun", "julai", "ogos", "september", "oktober", "november", "disember",
]

# Column widths (characters) of the certificate result tables; NOT NULL columns.
FORM_WIDTHS = {
    "doc_key": 500, "filename": 255, "year_directory": 50, "party_name": 150,
    "tarikh_berkuatkuasa": 50, "nombor_ppm": 50, "nombor_pendaftaran": 50, "nombor_cawangan": 50,
    "nama_pertubuhan": 150, "nama_asal_pertubuhan": 150, "nama_baharu_pertubuhan": 150,
    "nama_cawangan": 1000, "alamat_asal": 1000, "alamat_baharu": 1000, "alamat_cawangan": 1000,
    "alamat_berdaftar": 1000,
}
FORM_WIDTH_OVERRIDES = {"undang": {"alamat_berdaftar": 300}}
FORM_NOT_NULL = ["doc_key", "filename", "year_directory"]

# Roster member fields, in result table order.
ROSTER_FIELDS = ["jawatan", "nama", "no_kp", "no_telefon", "alamat", "majikan", "pekerjaan", "jantina"]
ROSTER_REQUIRED = ["jawatan", "nama"]
ROSTER_MISSING_PARTY_ID = -1

# Tagged-roster member fields.
TAGGED_FIELDS = [
    "position", "name", "address", "gender", "identification_number", "phone_number", "dob", "employer",
]
# Header words that always mean the employer column, whatever else the header says.
EMPLOYER_WORDS = ["majikan", "employer"]

# Dead-letter error types.
ERR_MISSING = "MISSING_MANDATORY_FIELDS"
ERR_LOW_CONFIDENCE = "LOW_CONFIDENCE"
ERR_EXTRACTION = "EXTRACTION_FAILED"
ERR_FORMAT = "INVALID_FORMAT"

# OCR job states.
GOOD_JOB_STATES = ["SUCCEEDED", "PARTIAL_SUCCESS"]
