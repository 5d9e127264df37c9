"""The season analytics plan: every derived table, built lazily from the feeds.

``SeasonPlan`` wires the operators together once, so a job that needs the
ratings, the features and the labels shares one logical plan for each table
instead of rebuilding it. Most tables stay lazy until a result is written or
collected. Two are stored when first used, because several passes read them:
the player context (every rating reads it twice) and the labelled training
table (split, fit, scoring, standardising).
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.ml import PipelineModel

from courtside.functions.seasons import event_year
from courtside.operators import box_scores, features, game_logs, labels, model, pca, ratings
from courtside.session import materialize
from courtside.sources.tables import Feeds


class SeasonPlan:
    """Every derived table of one folder of landed tables.

    ``event_years`` restricts the plan to the seasons whose mid-season event
    falls in those years (the held-out season, for the jobs that score or
    describe it). The restriction is applied where it changes nothing for the
    kept seasons: after cleaning and de-duplicating (which look at every row),
    on the per-season totals (Catalyst pushes it below their aggregates) and on
    the award pages' event year at the scan. Ratings, features and labels are
    then computed for the kept seasons only.
    """

    def __init__(self, feeds: Feeds, event_years: tuple[int, ...] | None = None):
        self.feeds = feeds
        self.event_years = tuple(event_years) if event_years else None

    @classmethod
    def from_path(cls, spark: SparkSession, root: str,
                  event_years: tuple[int, ...] | None = None) -> "SeasonPlan":
        return cls(Feeds(spark, root), event_years)

    def before_break(self, weeks: int) -> "SeasonPlan":
        """The same tables as they would have been ``weeks`` weeks before each season's
        break: later games count nowhere, those of cleaned logs included. The parsed
        responses and the labels don't depend on the date and are shared."""
        feeds = replace(self.feeds)
        feeds.season_segments = self.feeds.season_segments.withColumn(
            "last_pre_break_date", F.date_sub("last_pre_break_date", 7 * weeks))
        plan = SeasonPlan(feeds, self.event_years)
        cutoffs = feeds.season_segments.select(F.col("season").alias("SEASON"), "last_pre_break_date")
        # The calendar has one row per season, so it is broadcast.
        plan.clean_logs = (self.clean_logs.join(F.broadcast(cutoffs), "SEASON", "left")
                           .where(F.coalesce(F.col("GAME_DATE") <= F.col("last_pre_break_date"), F.lit(True)))
                           .select(*self.clean_logs.columns))
        plan.parsed_responses, plan.selection_labels = self.parsed_responses, self.selection_labels
        return plan

    def _kept(self, df: DataFrame) -> DataFrame:
        if self.event_years is None:
            return df
        return df.where(event_year("SEASON").isin(*self.event_years))

    def _kept_pages(self) -> DataFrame:
        pages = self.feeds.selection_pages
        if self.event_years is None:
            return pages
        return pages.where(F.col("event_year").isin(*self.event_years))

    # Cleaning and season totals -------------------------------------------
    @cached_property
    def clean_logs(self) -> DataFrame:
        return self._kept(game_logs.clean_game_logs(self.feeds.game_logs))

    @cached_property
    def player_totals(self) -> DataFrame:
        return self._kept(game_logs.player_segment_totals(self.feeds.player_game_logs,
                                                          self.feeds.season_segments))

    @cached_property
    def team_totals(self) -> DataFrame:
        return self._kept(game_logs.team_segment_totals(self.feeds.game_logs,
                                                        self.feeds.season_segments))

    # Box scores -------------------------------------------------------------
    @cached_property
    def parsed_responses(self) -> DataFrame:
        """Typed rows of every response, stored once: no other table reads a body. A
        plan for some seasons parses only what was requested for their games."""
        responses = self.feeds.box_score_responses
        if self.event_years is not None:
            games = self.clean_logs.select(F.col("GAME_ID").alias("game_id"))
            responses = responses.join(games, "game_id", "left_semi")
        return materialize(box_scores.parsed_responses(responses), "parsed-responses")

    @cached_property
    def chosen_responses(self) -> DataFrame:
        return box_scores.first_loadable(self.parsed_responses)

    @cached_property
    def player_box(self) -> DataFrame:
        return box_scores.player_rows(self.chosen_responses)

    @cached_property
    def team_box(self) -> DataFrame:
        return box_scores.team_rows(self.chosen_responses)

    @cached_property
    def box_with_season(self) -> DataFrame:
        return box_scores.box_scores_with_season(self.player_box, self.clean_logs)

    # Ratings ------------------------------------------------------------------
    @cached_property
    def team_context(self) -> DataFrame:
        return ratings.team_context(self.team_box, self.clean_logs, self.team_totals)

    @cached_property
    def league(self) -> DataFrame:
        return ratings.league_constants(self.team_context)

    @cached_property
    def possessions(self) -> DataFrame:
        return ratings.player_possessions(self.box_with_season)

    @cached_property
    def player_context(self) -> DataFrame:
        """Player, team and league season totals side by side: one row per player
        season, the input of every rating. Stored once under the checkpoint
        folder: each rating reads it in two passes (season means, then the
        formulas), and the stored copy cuts the long lineage to the raw feeds."""
        return materialize(ratings.player_context(self.player_totals, self.possessions,
                                                  self.team_context, self.league), "player-context")

    @cached_property
    def ratings(self) -> DataFrame:
        """The ratings table, unsorted (sorting is for output only)."""
        return ratings.advanced_stats(self.player_context, sort=False)

    @cached_property
    def total_win_shares(self) -> DataFrame:
        rows = box_scores.player_rows(self.chosen_responses, ("DEF_RATING",))
        defense = ratings.defensive_ratings(box_scores.box_scores_with_season(rows, self.clean_logs))
        return ratings.total_win_shares(self.player_context, defense)

    @cached_property
    def rates(self) -> DataFrame:
        return features.player_season_rates(self.box_with_season)

    @cached_property
    def features(self) -> DataFrame:
        """The feature table, unsorted."""
        return features.feature_table(self.player_totals, self.rates, self.ratings, sort=False)

    # Labels ---------------------------------------------------------------------
    @cached_property
    def roster_names(self) -> DataFrame:
        return labels.roster_extract(self._kept_pages())

    @cached_property
    def note_names(self) -> DataFrame:
        return labels.note_link_extract(self._kept_pages())

    @cached_property
    def selection_labels(self) -> DataFrame:
        return labels.selection_labels(self.roster_names, self.note_names, self.feeds.name_aliases)

    @cached_property
    def training(self) -> DataFrame:
        """The labelled table. The model jobs read it several times (split, fit,
        scoring, standardising), so it is stored once in the checkpoint folder."""
        return materialize(labels.training_table(self.features, self.selection_labels),
                           "training-table")

    # Model ------------------------------------------------------------------------
    held_out_years = model.HELD_OUT_YEARS

    @cached_property
    def model_rows(self) -> DataFrame:
        """Model features of every labelled row, with its part ('train' or 'score')."""
        return model.with_part(model.model_features(self.training), self.held_out_years)

    @cached_property
    def split_rows(self) -> DataFrame:
        """Training-part rows with their 'train' or 'test' split."""
        return model.train_test_split(self.model_rows.where("part = 'train'"))

    @cached_property
    def score_rows(self) -> DataFrame:
        return self.model_rows.where("part = 'score'")

    @cached_property
    def forest(self) -> PipelineModel:
        """The forest fitted on the 'train' split (runs a Spark job when first used)."""
        return model.fit_forest(self.split_rows.where("split = 'train'"))

    @cached_property
    def predictions(self) -> DataFrame:
        return model.season_predictions(self.forest, self.score_rows)

    @cached_property
    def defense_features(self) -> DataFrame:
        """Defensive rebounds, rating and win shares of the labelled player seasons."""
        rebounds = self.player_totals.select("PLAYER_ID", "SEASON", (F.col("REB") - F.col("OREB")).cast("double").alias("DREB"))
        shares = self.total_win_shares.select("PLAYER_ID", "SEASON", "DEF_RATING", "DWS")
        return materialize(
            self.training.select(*model.KEY, "PLAYER_ID", "SEASON").join(rebounds, ["PLAYER_ID", "SEASON"], "left")
            .join(shares, ["PLAYER_ID", "SEASON"], "left").select(*model.KEY, *model.DEFENSE_FEATURES), "defense-features")

    # Principal components -----------------------------------------------------------
    @cached_property
    def z_rows(self) -> DataFrame:
        return pca.standardize(self.score_rows)

    @cached_property
    def components(self) -> pca.Components:
        return pca.fit_components(self.z_rows)

    @cached_property
    def pc_scores(self) -> DataFrame:
        return pca.pca_scores(self.z_rows, self.components)
