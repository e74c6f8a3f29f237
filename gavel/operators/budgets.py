"""Team spending and budgets.

Team names always compare exactly: 'X', 'X ' and 'x' are three teams, and
'' is a team. Budget tables are tiny (one row per team) while the ledger
grows; every aggregate here runs over the ledger with map-side partial
aggregation, so a team owning a large share of players costs one partial
row per task, not one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.schemas import DEFAULT_BUDGET


def team_spend(ledger: DataFrame) -> DataFrame:
    """``team, expenses``: sum of non-null prices per non-null owner (0 if all null)."""
    return (
        ledger.where(F.col("owner").isNotNull())
        .groupBy(F.col("owner").alias("team"))
        .agg(F.coalesce(F.sum("auction_price"), F.lit(0)).cast("long").alias("expenses"))
    )


def team_budgets(teams: DataFrame, budget: int = DEFAULT_BUDGET) -> DataFrame:
    """``team, budget``: each distinct listed team with the same opening budget."""
    return (
        teams.select(F.col("team_name").alias("team"))
        .distinct()
        .withColumn("budget", F.lit(budget).cast("long"))
    )


def team_spending_report(
    ledger: DataFrame, teams: DataFrame, budget: int = DEFAULT_BUDGET
) -> DataFrame:
    """Per owning team: expenses, and ``budget - expenses`` for listed teams (else null)."""
    listed = team_budgets(teams, budget)
    return (
        team_spend(ledger)
        .join(listed, "team", "left")
        .select(
            "team",
            "expenses",
            (F.col("budget") - F.col("expenses")).cast("long").alias("remaining"),
        )
    )


def team_summary(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per owning team: expenses and stored budget minus expenses (null without a budget)."""
    return (
        team_spend(ledger)
        .join(budgets.select("team", "budget"), "team", "left")
        .select(
            "team",
            "expenses",
            (F.col("budget") - F.col("expenses")).cast("long").alias("remaining"),
        )
    )


def budget_of(budgets: DataFrame, default: int = DEFAULT_BUDGET) -> DataFrame:
    """``team, budget`` with a null stored budget replaced by the default."""
    return budgets.select(
        "team", F.coalesce(F.col("budget"), F.lit(default)).cast("long").alias("budget")
    )


def remaining_budget(
    ledger: DataFrame,
    teams: DataFrame,
    budgets: DataFrame,
    default: int = DEFAULT_BUDGET,
) -> DataFrame:
    """Every team named in the team list or budgets: budget, spent and what is left."""
    known = (
        teams.select(F.col("team_name").alias("team"))
        .union(budgets.select("team"))
        .distinct()
    )
    return (
        known.join(budgets.select("team", "budget"), "team", "left")
        .join(team_spend(ledger), "team", "left")
        .select(
            "team",
            F.coalesce(F.col("budget"), F.lit(default)).cast("long").alias("budget"),
            F.coalesce(F.col("expenses"), F.lit(0)).cast("long").alias("spent"),
        )
        .withColumn("remaining", F.col("budget") - F.col("spent"))
    )


def team_remaining(
    ledger: DataFrame, budgets: DataFrame, teams_wanted: DataFrame, default: int = DEFAULT_BUDGET
) -> DataFrame:
    """``team, remaining`` for each distinct non-null team in ``teams_wanted``.

    A team with no budgets row or a null budget gets ``default``; a team that
    owns nobody has spent 0.
    """
    wanted = teams_wanted.select("team").where(F.col("team").isNotNull()).distinct()
    return (
        wanted.join(budgets.select("team", "budget"), "team", "left")
        .join(team_spend(ledger), "team", "left")
        .select(
            "team",
            (
                F.coalesce(F.col("budget"), F.lit(default))
                - F.coalesce(F.col("expenses"), F.lit(0))
            ).cast("long").alias("remaining"),
        )
    )


def team_budget_of_bidders(bids: DataFrame, budgets: DataFrame, default: int = DEFAULT_BUDGET) -> DataFrame:
    """``team, budget`` for each team that bids; ``default`` where none is stored."""
    return (
        bids.select("team")
        .where(F.col("team").isNotNull())
        .distinct()
        .join(budgets.select("team", "budget"), "team", "left")
        .select("team", F.coalesce("budget", F.lit(default)).cast("long").alias("budget"))
    )


def teams_without_purchases(teams: DataFrame, ledger: DataFrame) -> DataFrame:
    """Listed teams that no ledger row names as owner (exact comparison)."""
    owners = ledger.select(F.col("owner").alias("team")).where(F.col("team").isNotNull())
    return (
        teams.select(F.col("team_name").alias("team"))
        .distinct()
        .join(owners, "team", "left_anti")
    )


def _fold(c):
    """Name folded for near-duplicate checks: trimmed of white space, lower case."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def team_list_issues(teams: DataFrame, budgets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Disagreements between the team list, the budgets and the ledger owners.

    Issues: listed_twice, no_budget, budget_unlisted, owner_unlisted and
    near_duplicate (a budget team or owner not listed that matches a listed
    name once trimmed and case-folded). ``players`` counts ledger rows owned
    by exactly that name.
    """
    listed = teams.select(F.col("team_name").alias("name"))
    listed_names = listed.distinct()
    budget_names = budgets.select(F.col("team").alias("name")).distinct()
    owner_names = (
        ledger.select(F.col("owner").alias("name")).where(F.col("name").isNotNull()).distinct()
    )
    folded_listed = listed_names.select(_fold(F.col("name")).alias("_fold")).distinct()

    twice = (
        listed.groupBy("name").count().where(F.col("count") > 1)
        .select("name", F.lit("listed_twice").alias("issue"))
    )
    no_budget = listed_names.join(budget_names, "name", "left_anti").select(
        "name", F.lit("no_budget").alias("issue")
    )
    budget_unlisted = budget_names.join(listed_names, "name", "left_anti")
    owner_unlisted = owner_names.join(listed_names, "name", "left_anti")
    near = (
        budget_unlisted.union(owner_unlisted)
        .distinct()
        .withColumn("_fold", _fold(F.col("name")))
        .join(folded_listed, "_fold", "left_semi")
        .select("name", F.lit("near_duplicate").alias("issue"))
    )
    issues = (
        twice.union(no_budget)
        .union(budget_unlisted.select("name", F.lit("budget_unlisted").alias("issue")))
        .union(owner_unlisted.select("name", F.lit("owner_unlisted").alias("issue")))
        .union(near)
    )
    counts = ledger.where(F.col("owner").isNotNull()).groupBy(
        F.col("owner").alias("name")
    ).agg(F.count(F.lit(1)).alias("players"))
    return issues.join(counts, "name", "left").select(
        "name", "issue", F.coalesce(F.col("players"), F.lit(0)).cast("long").alias("players")
    )


def squad_changes(
    moves: DataFrame, teams: DataFrame, budgets: DataFrame, default: int = DEFAULT_BUDGET
) -> DataFrame:
    """Per team: players before and after, gained and lost, money spent and left.

    ``moves`` has one row per player: owner_before, owner and auction_price. Listed
    teams appear even if they never owned anybody. A player who ends where they
    began counts as neither gained nor lost.
    """
    moved = (~F.col("owner_before").eqNullSafe(F.col("owner"))).cast("long")
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    names = ("players_before", "gained", "lost", "players_after", "spent")

    def entry(team, *values):
        return F.struct(team.alias("team"), *[v.alias(n) for v, n in zip(values, names)])

    price = F.coalesce(F.col("auction_price"), none)
    sides = F.array(
        entry(F.col("owner_before"), one, none, moved, none, none),
        entry(F.col("owner"), none, moved, none, one, price),
    )
    listed = teams.select(F.col("team_name").alias("team"), *[none.alias(n) for n in names])
    return (
        moves.select(F.inline(sides))
        .unionByName(listed)
        .where(F.col("team").isNotNull())
        .groupBy("team")
        .agg(*[F.sum(n).alias(n) for n in names])
        .join(budget_of(budgets, default), "team", "left")
        .select("team", *names, (F.coalesce(F.col("budget"), F.lit(default)) - F.col("spent")).alias("remaining"))
    )
