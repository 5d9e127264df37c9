"""Landed advanced box-score responses: parse, choose, split and audit.

Each landed request carries a JSON body with two result sets, PlayerStats and
TeamStats, whose rows are arrays aligned with a header list. Every body is parsed
once (``from_json``, JVM-side) into typed player and team rows; whoever needs them
more than once stores that result. Fields are looked up by header name, so a feed
that reorders or adds columns still loads correctly.

Loadable means: the body is one complete JSON object whose ``resultSets`` has an
entry named PlayerStats and one named TeamStats, each with non-empty headers
and rows. Every other response is a reject with the first reason that applies.
The status code alone never decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.session import materialize

# The body is parsed as the first of two array elements. The second holds the body's
# own digest, so that a body which is cut off, goes on after its object or closes the
# array itself does not give exactly these two.
WRAPPED_SCHEMA = ("array<struct<resultSets: array<struct<name: string, headers: array<string>, "
                  "rowSet: array<array<string>>>>, digest: string>>")
_PARSE_OPTIONS = {"allowSingleQuotes": "false"}
# White space allowed around a JSON document.
_JSON_SPACE = " \t\n\r"

RESPONSE_COLUMNS = ["response_id", "game_id", "requested_at", "status_code"]
PLAYER_BOX_COLUMNS = ["GAME_ID", "TEAM_ID", "TEAM_ABBREVIATION", "PLAYER_ID", "PLAYER_NAME",
                      "COMMENT", "MIN", "POSS", "PACE", "OREB_PCT", "TS_PCT", "USG_PCT", "PIE",
                      "response_id"]
TEAM_BOX_COLUMNS = ["GAME_ID", "TEAM_ID", "TEAM_ABBREVIATION", "MIN", "POSS", "PACE",
                    "OREB_PCT", "PIE", "response_id"]
REJECT_COLUMNS = ["response_id", "game_id", "requested_at", "status_code", "reason"]

# Types of the fields read from a result-set row, by header name.
_PLAYER_FIELDS = [("GAME_ID", "string"), ("TEAM_ID", "bigint"), ("TEAM_ABBREVIATION", "string"),
                  ("PLAYER_ID", "bigint"), ("PLAYER_NAME", "string"), ("COMMENT", "string"),
                  ("MIN", "minutes"), ("POSS", "bigint"), ("PACE", "double"),
                  ("OREB_PCT", "double"), ("TS_PCT", "double"), ("USG_PCT", "double"),
                  ("PIE", "double"), ("DEF_RATING", "double")]
_TEAM_FIELDS = [("GAME_ID", "string"), ("TEAM_ID", "bigint"), ("TEAM_ABBREVIATION", "string"),
                ("MIN", "minutes"), ("POSS", "bigint"), ("PACE", "double"),
                ("OREB_PCT", "double"), ("PIE", "double")]


def _result_set(parsed: Column, name: str) -> Column:
    return F.try_element_at(F.filter(parsed["resultSets"], lambda s: s["name"] == name), F.lit(1))


def _non_empty(arr: Column) -> Column:
    return F.coalesce(F.size(arr), F.lit(0)) > 0


def _positions(headers: Column, fields: list[tuple[str, str]]) -> Column:
    return F.array(*[F.array_position(headers, F.lit(name)).cast("int") for name, _ in fields])


def _typed(raw: Column, kind: str) -> Column:
    if kind == "string":
        return raw
    if kind == "double":
        # A 'NaN' text is a missing value, not a number.
        return F.nanvl(raw.try_cast("double"), F.lit(None).cast("double"))
    if kind == "bigint":
        return F.coalesce(raw.try_cast("bigint"), raw.try_cast("double").try_cast("bigint"))
    # Minutes arrive as 'm:ss' text; convert to fractional minutes.
    minutes = F.substring_index(raw, ":", 1).try_cast("double")
    seconds = F.substring_index(raw, ":", -1).try_cast("double")
    return F.when(raw.contains(":"), minutes + seconds / 60.0).otherwise(raw.try_cast("double"))


def _typed_rows(rows: Column, at: Column, fields: list[tuple[str, str]]) -> Column:
    """The distinct entries of a result set as structs, fields found by header name.

    Comparing arrays takes every pair of them. Entries with different hashes differ, so
    only result sets in which a hash recurs are compared.
    """
    hashes = F.transform(rows, lambda row: F.xxhash64(row))
    distinct = F.when(F.size(F.array_distinct(hashes)) == F.size(rows), rows).otherwise(F.array_distinct(rows))

    def entry(row: Column) -> Column:
        return F.struct(*[_typed(F.when(at[i] > 0, F.try_element_at(row, at[i])), kind).alias(name)
                          for i, (name, kind) in enumerate(fields)])
    return F.transform(distinct, entry)


def parsed_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``reason`` (null when loadable; else 'no_body', 'not_json' or
    'no_rows', the first that applies) and the typed rows of its two result sets,
    ``players`` and ``teams``. Bodies are dropped.

    The parse has its own projection and is used in the next, so it runs once per
    response however often the other columns refer to it.
    """
    digest = F.md5("body")
    wrapped = F.concat(F.lit("["), "body", F.lit(',{"digest":"'), digest, F.lit('"}]'))
    parsed = responses.select(*RESPONSE_COLUMNS, F.col("body").rlike(r"(?U)\A\s*\z").alias("_blank"),
                              F.ltrim("body", F.lit(_JSON_SPACE)).startswith("{").alias("_braced"), digest.alias("_digest"),
                              F.from_json(wrapped, WRAPPED_SCHEMA, _PARSE_OPTIONS).alias("_p"))
    whole = F.col("_braced") & (F.size("_p") == 2) & (F.get("_p", 1)["digest"] == F.col("_digest"))
    sets = parsed.select(*RESPONSE_COLUMNS, "_blank", whole.alias("_object"),
                         _result_set(F.get("_p", 0), "PlayerStats").alias("_ps"),
                         _result_set(F.get("_p", 0), "TeamStats").alias("_ts"))
    ps, ts = F.col("_ps"), F.col("_ts")
    has_rows = (ps.isNotNull() & ts.isNotNull()
                & _non_empty(ps["headers"]) & _non_empty(ps["rowSet"])
                & _non_empty(ts["headers"]) & _non_empty(ts["rowSet"]))
    reason = (F.when(F.coalesce("_blank", F.lit(True)), F.lit("no_body"))
              .when(~F.coalesce(F.col("_object"), F.lit(False)), F.lit("not_json"))
              .when(~F.coalesce(has_rows, F.lit(False)), F.lit("no_rows")))
    found = sets.select(*RESPONSE_COLUMNS, reason.alias("reason"), ps["rowSet"].alias("_pr"), ts["rowSet"].alias("_tr"),
                        _positions(ps["headers"], _PLAYER_FIELDS).alias("_pa"), _positions(ts["headers"], _TEAM_FIELDS).alias("_ta"))
    return found.select(*RESPONSE_COLUMNS, "reason",
                        _typed_rows(F.col("_pr"), F.col("_pa"), _PLAYER_FIELDS).alias("players"),
                        _typed_rows(F.col("_tr"), F.col("_ta"), _TEAM_FIELDS).alias("teams"))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Every response with its ``reason``, without its rows."""
    return parsed_responses(responses).select(*RESPONSE_COLUMNS, "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """The non-loadable ones of parsed responses, with their reason.

    Written as an explode of the (at most one) reason instead of a filter on
    it: the optimizer would push such a filter below the projections and inline
    the JSON parse into the condition several times over.
    """
    return parsed.select(*REJECT_COLUMNS[:-1], F.explode(F.array_compact(F.array("reason"))).alias("reason"))


def box_score_rejects(responses: DataFrame) -> DataFrame:
    """Every response that cannot be loaded, with the first reason that applies."""
    return rejected(parsed_responses(responses))


def first_loadable(parsed: DataFrame) -> DataFrame:
    """Per game_id, its loadable response with the earliest requested_at (ties by the
    smallest response_id), from stored parsed responses.

    The choice is a hash aggregate over three small columns: non-loadable rows carry a
    null ordering and are skipped, and repeated fetches of one game (even a game fetched
    on every run) are reduced map-side. Only the typed rows are joined to the chosen ids.
    """
    order = F.when(F.col("reason").isNull(), F.struct("requested_at", "response_id"))
    ids = (parsed.groupBy("game_id").agg(F.min_by("response_id", order).alias("response_id"))
           .where(F.col("response_id").isNotNull()).select("response_id"))
    return parsed.join(ids, "response_id", "left_semi")


def player_rows(chosen: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Player rows of already chosen responses; ``extra`` names further fields."""
    return chosen.select("response_id", F.explode("players").alias("_r")).select("_r.*", "response_id").select(*PLAYER_BOX_COLUMNS, *extra)


def team_rows(chosen: DataFrame) -> DataFrame:
    """Team rows of already chosen responses."""
    return chosen.select("response_id", F.explode("teams").alias("_r")).select("_r.*", "response_id").select(*TEAM_BOX_COLUMNS)


def player_box_scores(responses: DataFrame) -> DataFrame:
    """One typed row per player listed in each game's first usable response."""
    return player_rows(first_loadable(materialize(parsed_responses(responses), "parsed-responses")))


def team_box_scores(responses: DataFrame) -> DataFrame:
    """One typed row per team in each game's first usable response."""
    return team_rows(first_loadable(materialize(parsed_responses(responses), "parsed-responses")))


def box_scores_with_season(player_box: DataFrame, clean_logs: DataFrame) -> DataFrame:
    """Player box rows of the team each cleaned game kept, with that game's season.

    The join is on game and team, so only one side of every game survives, as in
    the source pipeline.
    """
    games = clean_logs.select("GAME_ID", "TEAM_ID", "SEASON")
    extra = [c for c in player_box.columns if c not in PLAYER_BOX_COLUMNS]
    return (player_box.join(games, ["GAME_ID", "TEAM_ID"])
            .select("GAME_ID", "TEAM_ID", "PLAYER_ID", "PLAYER_NAME", "MIN", "POSS", "PACE",
                    "OREB_PCT", "TS_PCT", "USG_PCT", "PIE", "SEASON", *extra))


def response_fetch_audit(responses: DataFrame) -> DataFrame:
    """Per requested game: fetch counts, usable and rejected, and first load time."""
    c = classify_responses(responses)
    ok = F.col("reason").isNull()
    return (c.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(ok.cast("long")).alias("loadable"),
        F.min("requested_at").alias("first_requested_at"),
        F.max("requested_at").alias("last_requested_at"),
        F.min(F.when(ok, F.col("requested_at"))).alias("first_loaded_at"))
        .select("game_id", "attempts", "loadable",
                (F.col("attempts") - F.col("loadable")).alias("rejected"),
                "first_requested_at", "last_requested_at", "first_loaded_at",
                (F.col("loadable") > 0).alias("loaded")))


def _request_summary(responses: DataFrame) -> DataFrame:
    c = classify_responses(responses)
    return c.groupBy(F.col("game_id").alias("GAME_ID")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max("requested_at").alias("last_requested_at"),
        F.sum(F.col("reason").isNull().cast("long")).alias("_loadable"))


def games_to_fetch(clean_logs: DataFrame, responses: DataFrame) -> DataFrame:
    """Cleaned games without a usable box score: the next loader run's work list."""
    summary = _request_summary(responses)
    return (clean_logs.select("GAME_ID", "GAME_DATE", "SEASON")
            .join(summary, "GAME_ID", "left")
            .where(F.coalesce(F.col("_loadable"), F.lit(0)) == 0)
            .select("GAME_ID", "GAME_DATE", "SEASON",
                    F.coalesce(F.col("attempts"), F.lit(0)).cast("long").alias("attempts"),
                    "last_requested_at"))


def box_score_coverage(clean_logs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per season, the share of cleaned games that already have a usable box score."""
    summary = _request_summary(responses)
    per_game = clean_logs.select("GAME_ID", "SEASON").join(summary, "GAME_ID", "left")
    loaded = F.coalesce(F.col("_loadable"), F.lit(0)) > 0
    return (per_game.groupBy("SEASON").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum(loaded.cast("long")).alias("loaded"))
        .select("SEASON", "games", "loaded",
                (F.col("games") - F.col("loaded")).alias("missing"),
                (F.col("loaded") / F.col("games")).cast("double").alias("coverage")))
