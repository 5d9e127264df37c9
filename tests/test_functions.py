import datetime
import unicodedata

from courtside.functions.arith import exact_avg, exact_sum
from courtside.functions.dates import iso_date
from courtside.functions.ids import pad_game_id
from courtside.functions.names import LETTER_SPELLINGS, fold_accents, repair_names
from courtside.functions.seasons import event_year, season_label


def test_pad_game_id(spark):
    df = spark.createDataFrame([("29600001",), ("12345678901",), ("0020000002",), (None,), ("",)], "g string")
    got = [r[0] for r in df.select(pad_game_id("g")).collect()]
    assert got == ["0029600001", "12345678901", "0020000002", None, "0000000000"]


def test_iso_date(spark):
    df = spark.createDataFrame([("1997-02-28",), ("2021-02-30",), ("2021-2-3",), (None,),
                                ("1997-02-28T00:00",), ("garbage",)], "d string")
    got = [r[0] for r in df.select(iso_date("d")).collect()]
    assert got == [datetime.date(1997, 2, 28), None, None, None, None, None]


def test_season_label_and_event_year(spark):
    df = spark.createDataFrame([(1996,), (1999,), (2022,)], "y int")
    rows = df.select(season_label("y").alias("s")).select("s", event_year("s").alias("e")).collect()
    assert [(r.s, r.e) for r in rows] == [("1996-97", 1997), ("1999-00", 2000), ("2022-23", 2023)]


def _python_fold(name: str) -> str:
    """Brute-force statement of the folding rule, one character at a time."""
    out = []
    for ch in unicodedata.normalize("NFC", name):
        if ch in LETTER_SPELLINGS:
            out.append(LETTER_SPELLINGS[ch])
            continue
        parts = unicodedata.normalize("NFD", ch)
        base = LETTER_SPELLINGS.get(parts[0], parts[0])
        if (len(parts) > 1 and base.isascii() and base.isalpha()
                and all(unicodedata.combining(m) for m in parts[1:])
                and "LATIN" in unicodedata.name(ch, "")):
            out.append(base)
        else:
            out.append(ch)
    return "".join(out)


def test_fold_accents_matches_rule_for_every_latin_letter(spark):
    letters = [chr(cp) for lo, hi in [(0x00C0, 0x024F), (0x1E00, 0x1EFF)] for cp in range(lo, hi + 1)
               if unicodedata.category(chr(cp)).startswith("L")]
    df = spark.createDataFrame([(c,) for c in letters], "n string")
    got = {r.n: r.f for r in df.select("n", fold_accents("n").alias("f")).collect()}
    for c in letters:
        assert got[c] == _python_fold(c), (c, hex(ord(c)), got[c])


def test_fold_accents_names(spark):
    names = ["Nikola Jokić", "Peja Stojaković", "Søren Łukasz \u0110orđe Þór Straße Æsir \u00d0",
             "Jokić", "Йован Ђорђевић", "Plain Name", "Zoë  Ortíz "]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(fold_accents("n")).collect()]
    assert got == ["Nikola Jokic", "Peja Stojakovic", "Soren Lukasz Dorde Thor Strasse AEsir \u00d0",
                   "Jokic", "Йован Ђорђевић", "Plain Name", "Zoe  Ortiz "]
    again = [r[0] for r in spark.createDataFrame([(g,) for g in got], "n string")
             .select(fold_accents("n")).collect()]
    assert again == got


def test_repair_names_alias_first(spark):
    aliases = spark.createDataFrame(
        [("Moonie", "Nilo Zanhall", "nickname"), ("Zeppo", "Xan Jokanović", "nickname")],
        "alias_token string, canonical_name string, note string")
    names = spark.createDataFrame([("Moonie Z.",), ("Zeppo",), ("moonie Z.",), ("Moonies X",),
                                   ("Ignác Falard",)], "name string")
    got = dict(repair_names(names, "name", aliases).select("name", "repaired_name").collect())
    assert got == {"Moonie Z.": "Nilo Zanhall", "Zeppo": "Xan Jokanović", "moonie Z.": "moonie Z.",
                   "Moonies X": "Moonies X", "Ignác Falard": "Ignac Falard"}


def test_clean_game_logs_is_idempotent(spark, data_dir):
    import os

    from courtside.operators.game_logs import clean_game_logs
    from courtside.sources.tables import read_table
    logs = read_table(spark, os.path.join(data_dir, "odd"), "game_logs")
    once = clean_game_logs(logs)
    twice = clean_game_logs(once)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == once.select("GAME_ID").distinct().count()


def test_letters_with_stroke_and_accent_fold(spark):
    df = spark.createDataFrame([("Ǿ ǿ Ǽ ǽ",)], "name string")
    assert df.select(fold_accents("name")).first()[0] == "O o AE ae"


def test_exact_sums_keep_values_beyond_the_decimal_type(spark):
    df = spark.createDataFrame([(1, 0.5), (1, 1e25), (1, None), (2, 0.1), (2, 0.2), (3, None)], "k int, x double")
    got = {r.k: (r.s, r.m) for r in df.groupBy("k").agg(exact_sum("x").alias("s"), exact_avg("x").alias("m")).collect()}
    assert got == {1: (1e25, 5e24), 2: (0.3, 0.15), 3: (None, None)}
