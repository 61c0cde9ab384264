"""Landing-line parsing recovers generated field values under the stated field rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dailybars.sources import landing

NAMES = ["ISIN", "Mnemonic", "Date", "Time", "StartPrice"]
HEADER = ",".join(NAMES)
TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
          "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

text = st.text(alphabet='ab ,"x', min_size=0, max_size=6)
field = st.one_of(text, st.sampled_from(TOKENS))


def encode(value: str, quote: bool, pad: str) -> str:
    """A field as a writer would put it on a line: quoted when needed or chosen."""
    if quote or "," in value or '"' in value:
        return pad + '"' + value.replace('"', '""') + '"' + pad
    return pad + value + pad


def expected(value: str, quoted: bool):
    v = value if quoted else value.strip(" ")
    return None if v == "" or v in TOKENS else v


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.lists(st.tuples(field, st.booleans(), st.sampled_from(["", " "])),
                              min_size=5, max_size=5), min_size=1, max_size=6))
def test_parse_recovers_fields(spark, rows):
    lines, want = [(  "f.csv", 1, HEADER)], []
    for i, row in enumerate(rows):
        encoded = [encode(v, q, pad) for v, q, pad in row]
        lines.append(("f.csv", i + 2, ",".join(encoded)))
        want.append(tuple(expected(v, q or "," in v or '"' in v) for v, q, _ in row))
    df = spark.createDataFrame(lines, "source_key string, line_no int, line string")
    got = landing.parse_landing_lines(df, NAMES).orderBy("line_no").collect()
    blank = [i for i, (_, _, line) in enumerate(lines[1:]) if line.strip(" ") == ""]
    assert [tuple(r[n] for n in NAMES) for r in got] == [w for i, w in enumerate(want) if i not in blank]
    assert all(r["_n_fields"] == 5 for r in got)
