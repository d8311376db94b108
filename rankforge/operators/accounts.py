"""Time-based account maintenance: supporter expiry and freeze timers.

Each maintenance step is a set-based update: one projection with
``F.when`` over the whole account table, or an anti join, instead of one
statement per affected account. Every update is evaluated against the
input row only, so applying it again at the same time changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge import config as C
from rankforge.functions import columns as X
from rankforge.functions.ranking import dense_position


def _expired(as_of: int) -> Column:
    """Supporter time over: ``donor_expire < as_of`` (NULL is never expired)."""
    return F.coalesce(F.col("donor_expire") < F.lit(as_of).cast("bigint"), F.lit(False))


def expired_privileges(as_of: int) -> Column:
    """New privileges: donor and premium cleared when a donor's time is over."""
    donor = F.coalesce(X.has_any_bit("privileges", C.PRIV_DONOR), F.lit(False))
    return F.when(donor & _expired(as_of), X.clear_bits("privileges", C.PRIV_SUPPORTER)).otherwise(
        F.col("privileges")
    )


def synced_custom_badge(as_of: int) -> Column:
    """New custom-badge right: 0 once expired, 1 while time remains."""
    t = F.lit(as_of).cast("bigint")
    return (
        F.when(F.col("donor_expire") < t, F.lit(0))
        .when(F.col("donor_expire") > t, F.lit(1))
        .otherwise(F.col("can_custom_badge"))
        .cast("int")
    )


def expire_supporters(users: DataFrame, as_of: int) -> DataFrame:
    """Users with supporter perks expired and custom-badge rights resynced."""
    return users.withColumns(
        {"privileges": expired_privileges(as_of), "can_custom_badge": synced_custom_badge(as_of)}
    )


def purge_supporter_badges(user_badges: DataFrame, users: DataFrame, as_of: int) -> DataFrame:
    """Badge rows that stay after removing expired users' supporter badges.

    Only supporter-badge rows take part in the anti join; all other badges
    pass straight through, so the shuffle covers just the rows that may go.
    """
    is_supporter_badge = F.col("badge").isin(*C.SUPPORTER_BADGES)
    others = user_badges.filter(~is_supporter_badge | F.col("badge").isNull())
    candidates = user_badges.filter(is_supporter_badge)
    expired = users.filter(_expired(as_of)).select(F.col("id").alias("_expired_id"))
    kept = candidates.join(expired, candidates["user"] == expired["_expired_id"], "left_anti")
    return others.unionByName(kept)


def supporter_changes(users: DataFrame, user_badges: DataFrame, as_of: int) -> DataFrame:
    """Accounts whose perks, custom-badge right or supporter badges change."""
    badge_counts = (
        user_badges.filter(F.col("badge").isin(*C.SUPPORTER_BADGES))
        .groupBy(F.col("user").alias("_uid"))
        .agg(F.count(F.lit(1)).alias("_badges"))
    )
    joined = users.join(badge_counts, users["id"] == badge_counts["_uid"], "left")
    out = joined.select(
        "id",
        F.col("privileges").alias("old_privileges"),
        expired_privileges(as_of).alias("new_privileges"),
        F.col("can_custom_badge").alias("old_can_custom_badge"),
        synced_custom_badge(as_of).alias("new_can_custom_badge"),
        F.when(_expired(as_of), F.coalesce(F.col("_badges"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias(
            "badges_removed"
        ),
    )
    changed = (
        ~F.col("old_privileges").eqNullSafe(F.col("new_privileges"))
        | ~F.col("old_can_custom_badge").eqNullSafe(F.col("new_can_custom_badge"))
        | (F.col("badges_removed") > 0)
    )
    return out.filter(changed)


def due_users(users: DataFrame, as_of: int) -> DataFrame:
    """Accounts whose freeze deadline has passed at ``as_of``."""
    return users.filter(X.is_due("frozen", as_of))


def restrict_expired_freezes(users: DataFrame, as_of: int) -> DataFrame:
    """Users with due freeze timers applied: public bit cleared, timer reset.

    All three columns are derived from the same input row in one
    projection, so clearing ``frozen`` cannot hide the condition from the
    other two.
    """
    due = X.is_due("frozen", as_of)
    return users.withColumns(
        {
            "privileges": F.when(due, X.clear_bits("privileges", C.PRIV_PUBLIC)).otherwise(F.col("privileges")),
            "frozen": F.when(due, F.lit(0).cast("bigint")).otherwise(F.col("frozen")),
            "ban_datetime": F.when(due, F.lit(as_of).cast("bigint")).otherwise(F.col("ban_datetime")),
        }
    )


def applied_freezes(users: DataFrame, earlier: DataFrame | None, as_of: int) -> DataFrame:
    """The deadlines applied so far: those due at ``as_of`` and those of earlier runs.

    One row per account and deadline (``user_id``, ``deadline``, ``restricted_at``).
    """
    now = due_users(users, as_of).select(
        F.col("id").alias("user_id"), F.col("frozen").alias("deadline"),
        F.lit(as_of).cast("bigint").alias("restricted_at"),
    )
    return now if earlier is None else now.unionByName(earlier)


def with_applied_freezes(users: DataFrame, applied: DataFrame) -> DataFrame:
    """Current accounts, with deadlines that an earlier run applied left as it set them.

    The source still shows such a deadline; applying it again would restrict
    the account twice. A new deadline of the same account is not affected.
    """
    done = applied.groupBy(F.col("user_id").alias("_uid"), F.col("deadline").alias("_deadline")).agg(
        F.max("restricted_at").alias("_at")
    )
    joined = users.join(done, (users["id"] == done["_uid"]) & (users["frozen"] == done["_deadline"]), "left")
    was_applied = F.col("_at").isNotNull()
    changed = {
        "privileges": F.when(was_applied, X.clear_bits("privileges", C.PRIV_PUBLIC)).otherwise(F.col("privileges")),
        "frozen": F.when(was_applied, F.lit(0).cast("bigint")).otherwise(F.col("frozen")),
        "ban_datetime": F.coalesce("_at", "ban_datetime"),
    }
    return joined.select(*(changed[c].alias(c) if c in changed else c for c in users.columns))


def restrictions(users: DataFrame, as_of: int) -> DataFrame:
    """One row per due user with privileges before and after restriction."""
    return due_users(users, as_of).select(
        F.col("id").alias("user_id"),
        "username",
        "country",
        F.col("privileges").alias("old_privileges"),
        X.clear_bits("privileges", C.PRIV_PUBLIC).alias("new_privileges"),
    )


def freeze_audit_log(
    users: DataFrame, admin_logs: DataFrame, as_of: int, actor: str = C.DEFAULT_ACTOR
) -> DataFrame:
    """Audit rows for the accounts restricted at ``as_of``.

    Ids continue the log: the largest existing id (0 if empty) plus the
    user's position among due users by id.
    """
    due = due_users(users, as_of).select("id", F.lit(as_of).cast("bigint").alias("restricted_at"))
    return restriction_log(due, admin_logs, actor)


def restriction_log(restricted: DataFrame, admin_logs: DataFrame, actor: str = C.DEFAULT_ACTOR) -> DataFrame:
    """Audit rows for accounts restricted at their own times (``id``, ``restricted_at``), in that order.

    The numbering is distributed (range-partitioned), and the prior maximum is
    a scalar subquery.
    """
    prior_max = admin_logs.select(F.coalesce(F.max("id"), F.lit(0).cast("bigint"))).scalar()
    due = restricted.select(F.col("id").alias("userid"), "restricted_at")
    numbered = dense_position(due, [], [F.col("restricted_at").asc(), F.col("userid").asc()], "_pos")
    return numbered.select(
        (prior_max + F.col("_pos")).cast("bigint").alias("id"),
        "userid",
        F.lit(C.FREEZE_MESSAGE).alias("text"),
        F.col("restricted_at").alias("datetime"),
        F.lit(actor).cast("string").alias("through"),
    )


def ban_events(users: DataFrame, as_of: int) -> DataFrame:
    """Two outbox events per restricted account: a ban and a staff notice."""
    return restriction_events(due_users(users, as_of).withColumn("restricted_at", F.lit(as_of).cast("bigint")))


def restriction_events(restricted: DataFrame) -> DataFrame:
    """The events of accounts restricted at their own times (``id``, ``username``, ``restricted_at``)."""
    events = F.array(
        F.struct(F.lit("ban").alias("kind"), F.col("id").cast("string").alias("payload")),
        F.struct(
            F.lit("notice").alias("kind"),
            F.concat(F.col("username"), F.lit(" " + C.FREEZE_MESSAGE)).alias("payload"),
        ),
    )
    return restricted.select(F.col("id").alias("user_id"), "restricted_at", F.inline(events)).select(
        "kind", "user_id", "payload", F.col("restricted_at").alias("datetime")
    )


def _home_scope(users: DataFrame) -> DataFrame:
    return users.select(
        F.col("id").alias("_due_id"), X.board_country("country").alias("_home")
    )


def evict_restricted(boards: DataFrame, users: DataFrame, as_of: int) -> DataFrame:
    """Board entries left after removing the accounts restricted at ``as_of``.

    An entry goes if it belongs to a due user and is on a global board or on
    the board of that user's current country (unless unknown). Entries on
    other countries' boards stay.
    """
    return evict_accounts(boards, due_users(users, as_of))


def evict_accounts(boards: DataFrame, restricted: DataFrame) -> DataFrame:
    """Board entries left after removing ``restricted`` accounts (columns id, country)."""
    due = _home_scope(restricted)
    cond = (boards["user_id"] == due["_due_id"]) & (
        boards["country"].isNull()
        | ((boards["country"] == due["_home"]) & (due["_home"] != C.UNKNOWN_COUNTRY))
    )
    return boards.join(due, cond, "left_anti")


def restriction_fallout(users: DataFrame, boards: DataFrame, as_of: int) -> DataFrame:
    """Per restricted account: entries removed, and entries left behind."""
    due = _home_scope(due_users(users, as_of))
    entries = boards.select(F.col("user_id"), F.col("country").alias("_board_country"))
    joined = due.join(entries, due["_due_id"] == entries["user_id"], "left")
    is_global = F.col("user_id").isNotNull() & F.col("_board_country").isNull()
    in_home = (F.col("_board_country") == F.col("_home")) & (F.col("_home") != C.UNKNOWN_COUNTRY)
    elsewhere = F.col("_board_country").isNotNull() & ~F.coalesce(in_home, F.lit(False))
    return joined.groupBy(F.col("_due_id").alias("user_id")).agg(
        F.count_if(is_global).cast("bigint").alias("global_removed"),
        F.count_if(F.coalesce(in_home, F.lit(False))).cast("bigint").alias("country_removed"),
        F.count_if(elsewhere).cast("bigint").alias("left_behind"),
    )
