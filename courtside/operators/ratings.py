"""Season ratings: team and league context, efficiency (PER) and offensive win shares.

Everything is one lazy plan. Box scores and game lines are aggregated to team,
player and league seasons first (aggregate before join), the small per-season
league table is broadcast, and every formula is a projection over one row of
player, team and league season totals. The formulas are layered in a few
``withColumns`` steps so shared terms are computed once.

Names: bare columns are a player's season totals, ``_TM`` the team's, ``_LG``
the league's. Division is real division in which a zero denominator or a null
operand gives null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.arith import div, exact_avg, exact_sum, square
from courtside.operators.ranking import global_rank
from courtside.sources.tables import TOTAL_COLUMNS

TEAM_CONTEXT_COLUMNS = (["TEAM_ID", "SEASON", "GP_TM", "MIN_TM"]
                        + [f"{c}_TM" for c in TOTAL_COLUMNS] + ["PACE_TM", "OREB_PCT_TM"])

LEAGUE_SUMS = ["GP", "FGM", "FGA", "FTM", "FTA", "PF", "PTS", "AST", "OREB", "REB", "TOV"]

PLAYER_CONTEXT_COLUMNS = (
    ["PLAYER_ID", "SEASON", "TEAM_ID", "PLAYER_NAME", "GP", "MIN"] + TOTAL_COLUMNS
    + ["MIN_TM", "PTS_TM", "FGM_TM", "FGA_TM", "FG3M_TM", "FTM_TM", "FTA_TM", "OREB_TM",
       "AST_TM", "TOV_TM", "PACE_TM", "OREB_PCT_TM", "PACE_LG", "FTM_LG", "FTA_LG", "PF_LG",
       "factor", "VOP", "DRB", "PPP_LG", "PPG_LG"])

c = F.col


def team_context(team_box: DataFrame, clean_logs: DataFrame, team_totals: DataFrame) -> DataFrame:
    """Team season totals (suffixed _TM) plus mean pace and offensive-rebound
    share over the team box scores of the team's cleaned games."""
    rates = (team_box.join(clean_logs.select("GAME_ID", "TEAM_ID", "SEASON"), ["GAME_ID", "TEAM_ID"])
             .groupBy("TEAM_ID", "SEASON")
             .agg(exact_avg("PACE").alias("PACE_TM"), exact_avg("OREB_PCT").alias("OREB_PCT_TM")))
    totals = team_totals.select(
        "TEAM_ID", "SEASON",
        *[c(x).alias(f"{x}_TM") for x in ["GP", "MIN"] + TOTAL_COLUMNS])
    return totals.join(rates, ["TEAM_ID", "SEASON"]).select(*TEAM_CONTEXT_COLUMNS)


def league_constants(team_ctx: DataFrame) -> DataFrame:
    """Per season: league totals over the team seasons with context, and the
    constants both ratings use."""
    lg = team_ctx.groupBy("SEASON").agg(
        exact_avg("PACE_TM").alias("PACE_LG"),
        *[F.sum(f"{x}_TM").cast("long").alias(f"{x}_LG") for x in LEAGUE_SUMS])
    return lg.select(
        "SEASON", "PACE_LG", *[f"{x}_LG" for x in LEAGUE_SUMS],
        (F.lit(2.0 / 3.0) - div(div(c("AST_LG") * 0.5, "FGM_LG"),
                                div(c("FGM_LG") * 2, "FTM_LG"))).alias("factor"),
        div("PTS_LG", c("FGA_LG") - c("OREB_LG") + c("TOV_LG") + c("FTA_LG") * 0.44).alias("VOP"),
        div(c("REB_LG") - c("OREB_LG"), "REB_LG").alias("DRB"),
        div("PTS_LG", c("FGA_LG") + c("FTA_LG") * 0.44 + c("TOV_LG")).alias("PPP_LG"),
        div("PTS_LG", "GP_LG").alias("PPG_LG"))


def player_possessions(box_with_season: DataFrame) -> DataFrame:
    """Possessions and pace summed per player season; players who only sat out
    still get a row, with sums of 0."""
    return box_with_season.groupBy("PLAYER_ID", "SEASON").agg(
        F.coalesce(F.sum("POSS"), F.lit(0)).cast("long").alias("POSS_SUM"),
        F.coalesce(exact_sum("PACE"), F.lit(0.0)).alias("PACE_SUM"))


def player_context(player_totals: DataFrame, possessions: DataFrame, team_ctx: DataFrame,
                   league: DataFrame) -> DataFrame:
    """Player season totals beside the team's totals and the league constants.

    Only player seasons with box-score rows (a possessions row) are rated; a
    player season whose team lacks context drops out. The league table has one
    row per season of the reference calendar, so it is broadcast.
    """
    rated = player_totals.join(possessions.select("PLAYER_ID", "SEASON"),
                               ["PLAYER_ID", "SEASON"], "left_semi")
    lg = league.select("SEASON", "PACE_LG", "FTM_LG", "FTA_LG", "PF_LG", "factor", "VOP", "DRB",
                       "PPP_LG", "PPG_LG")
    return (rated.join(team_ctx, ["TEAM_ID", "SEASON"])
            .join(F.broadcast(lg), "SEASON")
            .select(*PLAYER_CONTEXT_COLUMNS))


def team_scoring_terms(team_ctx: DataFrame) -> DataFrame:
    """Per team season: scoring possessions, play success rate, offensive-rebound weight."""
    return _with_team_terms(team_ctx).select(
        "TEAM_ID", "SEASON", "Team_Scoring_Poss", "Team_Play", "Team_ORB_Weight")


def _with_team_terms(df: DataFrame) -> DataFrame:
    df = df.withColumn(
        "Team_Scoring_Poss",
        c("FGM_TM") + (1 - square(1 - div("FTM_TM", "FTA_TM"))) * c("FTA_TM") * 0.4)
    df = df.withColumn(
        "Team_Play", div("Team_Scoring_Poss", c("FGA_TM") + c("FTA_TM") * 0.4 + c("TOV_TM")))
    o, p = c("OREB_PCT_TM"), c("Team_Play")
    return df.withColumn("Team_ORB_Weight", div((1 - o) * p, (1 - o) * p + o * (1 - p)))


def _with_scoring_parts(df: DataFrame) -> DataFrame:
    share = div("MIN", c("MIN_TM") / 5.0)
    df = df.withColumn("_share", share)
    s = c("_share")
    df = df.withColumn(
        "qAST",
        s * 1.14 * div(c("AST_TM") - c("AST"), "FGM_TM")
        + div(div("AST_TM", "MIN_TM") * c("MIN") * 5 - c("AST"),
              div("FGM_TM", "MIN_TM") * c("MIN") * 5 - c("FGM")) * (1 - s))
    df = df.withColumns({
        "_own": 1 - 0.5 * div(c("PTS") - c("FTM"), c("FGA") * 2) * c("qAST"),
        "_mates": div((c("PTS_TM") - c("FTM_TM")) - (c("PTS") - c("FTM")),
                      (c("FGA_TM") - c("FGA")) * 2),
    })
    return df.withColumns({
        "FG_Part": c("FGM") * c("_own"),
        "AST_Part": c("_mates") * c("AST") * 0.5,
        "FT_Part": (1 - square(1 - div("FTM", "FTA"))) * 0.4 * c("FTA"),
        "ORB_Part": c("OREB") * c("Team_ORB_Weight") * c("Team_Play"),
    })


def _with_points_and_possessions(df: DataFrame) -> DataFrame:
    df = df.withColumn(
        "_keep", 1 - div("OREB_TM", "Team_Scoring_Poss") * c("Team_ORB_Weight") * c("Team_Play"))
    df = df.withColumns({
        "PProd_FG_Part": (c("FGM") + c("FG3M") * 0.5) * 2 * c("_own"),
        "PProd_AST_Part": div(c("FGM_TM") - c("FGM") + (c("FG3M_TM") - c("FG3M")) * 0.5,
                              c("FGM_TM") - c("FGM")) * 2 * 0.5 * c("_mates") * c("AST"),
        "PProd_ORB_Part": div(c("ORB_Part") * c("PTS_TM"), "Team_Scoring_Poss"),
        "ScPoss": (c("FG_Part") + c("AST_Part") + c("FT_Part")) * c("_keep") + c("ORB_Part"),
        "FGxPoss": (c("FGA") - c("FGM")) * (1 - 1.07 * c("OREB_PCT_TM")),
        "FTxPoss": square(1 - div("FTM", "FTA")) * 0.4 * c("FTA"),
    })
    df = df.withColumns({
        "PProd": (c("PProd_FG_Part") + c("PProd_AST_Part") + c("FTM")) * c("_keep")
        + c("PProd_ORB_Part"),
        "TotPoss": c("ScPoss") + c("FGxPoss") + c("FTxPoss") + c("TOV"),
    })
    df = df.withColumns({
        "Marginal_Offense": c("PProd") - 0.92 * c("PPP_LG") * c("TotPoss"),
        "Marginal_PPW": 0.32 * c("PPG_LG") * div("PACE_TM", "PACE_LG"),
    })
    return df.withColumn("WS", div("Marginal_Offense", "Marginal_PPW"))


def rating_terms(context: DataFrame) -> DataFrame:
    """All win-share terms for every player-context row (no minutes filter)."""
    return _with_points_and_possessions(_with_scoring_parts(_with_team_terms(context)))


def _uper(df: DataFrame) -> Column:
    r = div("AST_TM", "FGM_TM")
    vop, drb = c("VOP"), c("DRB")
    total = (c("FG3M") + (2.0 / 3.0) * c("AST") + (2 - c("factor") * r) * c("FGM")
             + c("FTM") * 0.5 * (1 + (1 - r) + (2.0 / 3.0) * r)
             - vop * c("TOV") - vop * drb * (c("FGA") - c("FGM"))
             - vop * 0.44 * (0.44 + 0.56 * drb) * (c("FTA") - c("FTM"))
             + vop * (1 - drb) * (c("REB") - c("OREB")) + vop * drb * c("OREB")
             + vop * c("STL") + vop * drb * c("BLK")
             - c("PF") * (div("FTM_LG", "PF_LG") - 0.44 * div("FTA_LG", "PF_LG") * vop))
    return div(1, "MIN") * total


def with_per(rows: DataFrame) -> DataFrame:
    """Add uPER, aPER and PER to player-context rows with MIN > 0.

    The season mean of aPER is a grouped aggregate joined back by broadcast (one
    row per season), not a window over the season, which would put a whole
    season's players into one task.
    """
    rated = rows.where(c("MIN") > 0).withColumn("uPER", _uper(rows))
    rated = rated.withColumn("aPER", div("PACE_LG", "PACE_TM") * c("uPER"))
    means = rated.groupBy("SEASON").agg(exact_avg("aPER").alias("_aPER_LG"))
    return (rated.join(F.broadcast(means), "SEASON")
            .withColumn("PER", div(c("aPER") * 15, "_aPER_LG")).drop("_aPER_LG"))


def per(context: DataFrame) -> DataFrame:
    return with_per(context).select("PLAYER_ID", "SEASON", "TEAM_ID", "uPER", "aPER", "PER")


def scoring_parts(context: DataFrame) -> DataFrame:
    return rating_terms(context).select(
        "PLAYER_ID", "SEASON", "TEAM_ID", "qAST", "FG_Part", "AST_Part", "FT_Part", "ORB_Part")


def points_produced(context: DataFrame) -> DataFrame:
    return rating_terms(context).select(
        "PLAYER_ID", "SEASON", "PProd_FG_Part", "PProd_AST_Part", "PProd_ORB_Part", "PProd")


def total_possessions(context: DataFrame) -> DataFrame:
    return rating_terms(context).select(
        "PLAYER_ID", "SEASON", "ScPoss", "FGxPoss", "FTxPoss", "TotPoss")


def win_shares(context: DataFrame) -> DataFrame:
    return rating_terms(context).select(
        "PLAYER_ID", "SEASON", "Marginal_Offense", "Marginal_PPW", "WS")


def defensive_ratings(box_with_season: DataFrame) -> DataFrame:
    """Mean points allowed per 100 possessions (DEF_RATING) over a player season's box scores."""
    return box_with_season.groupBy("PLAYER_ID", "SEASON").agg(exact_avg("DEF_RATING").alias("DEF_RATING"))


def total_win_shares(context: DataFrame, defense: DataFrame) -> DataFrame:
    """Win shares for both ends of the floor, per player season with minutes.

    The defensive half credits a player with the possessions that the team defended
    during the player's minutes, at the points saved against 1.08 times the league's points
    per possession, in wins. DEF_RATING counts points per 100 possessions, so the league
    is measured per possession too (VOP). A missing half leaves the total missing.
    """
    rated = (rating_terms(context.where(c("MIN") > 0)).join(defense, ["PLAYER_ID", "SEASON"], "left")
             .withColumn("DEF_POSS", c("PACE_TM") * c("MIN_TM") / 240))
    saved = div("MIN", "MIN_TM") * c("DEF_POSS") * (1.08 * c("VOP") - c("DEF_RATING") / 100)
    per_win = 0.32 * c("PPG_LG") * div("PACE_TM", "PACE_LG")
    return (rated.withColumn("DWS", div(saved, per_win))
            .select("PLAYER_ID", "SEASON", "PLAYER_NAME", "TEAM_ID", "DEF_RATING", "DEF_POSS", "DWS", c("WS").alias("OWS"),
                    (c("WS") + c("DWS")).alias("TOTAL_WS")))


def advanced_stats(context: DataFrame, sort: bool = True) -> DataFrame:
    """The ratings table: PER and offensive win shares per rated player season
    (MIN > 0), best win shares first. Both ratings come from the same context
    row, so no rating is joined back to another."""
    rated = with_per(rating_terms(context)).select("PLAYER_NAME", "PLAYER_ID", "SEASON", "PER", "WS")
    return best_first(rated) if sort else rated


def best_first(ratings: DataFrame) -> DataFrame:
    return ratings.orderBy(F.desc_nulls_last("WS"), "SEASON", "PLAYER_ID")


def ws_leaderboard(ratings: DataFrame) -> DataFrame:
    """Every rated player season ranked by win shares (nulls last), ties by
    season and player id; ranks are consecutive from 1."""
    ranked = global_rank(ratings, "ws_rank", primary=c("WS"), descending=True,
                         tie_breakers=["SEASON", "PLAYER_ID"])
    return ranked.select("ws_rank", "PLAYER_ID", "SEASON", "PLAYER_NAME", "WS")


def rating_summary(team_ctx: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per season: team seasons with context, rated players, missing ratings,
    mean PER (15 by construction) and the win-share range."""
    teams = team_ctx.groupBy("SEASON").agg(F.count(F.lit(1)).alias("team_seasons"))
    rated = ratings.groupBy("SEASON").agg(
        F.count(F.lit(1)).alias("rated"),
        F.count_if(c("PER").isNull()).alias("null_per"),
        F.count_if(c("WS").isNull()).alias("null_ws"),
        exact_avg("PER").alias("mean_per"),
        F.min("WS").alias("min_ws"),
        F.max("WS").alias("max_ws"))
    both = teams.join(rated, "SEASON", "full")
    return both.select(
        "SEASON",
        *[F.coalesce(c(x), F.lit(0)).cast("long").alias(x)
          for x in ["team_seasons", "rated", "null_per", "null_ws"]],
        "mean_per", "min_ws", "max_ws")
