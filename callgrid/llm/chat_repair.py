"""Repairing conversations whose turns were lost, repeated, cut off or mislabelled.

A conversation should be an optional system turn followed by pairs of user and assistant
turns.  The cheapest edits that lead there are a shortest path through a lattice: a node
is a number of turns read and the kind of the last turn written, and an arc keeps,
relabels, deletes or inserts a turn.  Paths are found by auction.  Every node has a price,
a lower bound of what the way from it to the end costs; a path grows along arcs that
account for their node's price, and shrinks where no arc does, which raises the price.
In the end the prices are exact, and the arcs that account for them are the cheapest edits.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from callgrid.llm.staging import staged

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, RELABEL: 3, DELETE: 4, INSERT: 3}
CUT_OFF_COST = 3
ROLES = {"u": "user", "a": "assistant"}
# What may follow the last turn written (by its initial; "" at the beginning).
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
END = (-1, "")

# A turn as one character: its initial, a capital if its text is cut off, or:
OTHER_ROLE, OTHER_CUT_OFF, UNUSABLE = "?", "!", "x"

ANY, BLANKS = r"[^\x20\x09-\x0D]", r"[\x20\x09-\x0D]"


def arcs(codes: str, node: tuple[int, str]) -> Iterator[tuple[str, int, tuple[int, str]]]:
    """The edits possible at a node: initial, cost and the node that they lead to."""
    at, last = node
    if at == len(codes) and last in COMPLETE:
        yield "", 0, END
    new = FOLLOWS[last][-1]
    yield INSERT, COSTS[INSERT], (at, new)
    if at < len(codes):
        code = codes[at]
        yield DELETE, COSTS[DELETE], (at + 1, last)
        if code != UNUSABLE:
            extra = CUT_OFF_COST if code.isupper() or code == OTHER_CUT_OFF else 0
            yield RELABEL, COSTS[RELABEL] + extra, (at + 1, new)
            if code.lower() in FOLLOWS[last]:
                yield KEEP, COSTS[KEEP] + extra, (at + 1, code.lower())


def settle(codes: str, origin: tuple[int, str], prices: dict, settled: set) -> None:
    """Raise prices until a path from ``origin`` reaches a settled node, whose price is exact."""
    path = [origin]
    while path[-1] not in settled:
        node = path[-1]
        least, onward = min((cost + prices[to], to) for _, cost, to in arcs(codes, node))
        if prices[node] < least:
            prices[node] = least
            if len(path) > 1:
                path.pop()
        else:
            path.append(onward)
    settled.add(origin)


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, the first in code-point order if several are.

    Origins are settled from the last turn to the first.  The way from a node leads over
    the next turn, so the least price there is a bound to start from, and a few steps
    settle each origin, however long the conversation is.
    """
    prices, bound, settled = {END: 0}, 0, {END}
    for at in range(len(codes), -1, -1):
        origins = [(at, last) for last in FOLLOWS]
        prices |= dict.fromkeys(origins, bound)
        for origin in origins:
            settle(codes, origin, prices, settled)
        bound = min(prices[origin] for origin in origins)
    node, edits = (0, ""), []
    while node != END:
        edit, node = min((edit, to) for edit, cost, to in arcs(codes, node)
                         if cost + prices[to] == prices[node])
        edits.append(edit)
    return prices[0, ""], "".join(edits)


PLAN = StructType([StructField("cost", LongType()), StructField("edits", StringType())])


@F.pandas_udf(PLAN)
def plan_edits(codes: pd.Series) -> pd.DataFrame:
    """Cheapest edits of many conversations; those with equal codes are planned once."""
    plans = {c: cheapest_edits(c) for c in codes.unique()}
    return pd.DataFrame([plans[c] for c in codes], columns=["cost", "edits"])


def with_faults(turns: DataFrame) -> DataFrame:
    """Numbered turns (``conv``, ``place``, ``turn``, ``role``, ``text``) with their first fault.

    ``fault`` is ``blank``, ``duplicate`` (role and text occurred before), ``truncated``
    (the text ends without a sentence mark) or null.  ``follows`` has the initials of the
    turn before and of this one.  Texts themselves are not shuffled.
    """
    initial = F.left("role", F.lit(1))
    last_mark = rf"[.!?]{BLANKS}*\z"
    judged = turns.select("conv", "place", "turn", initial.alias("initial"),
                          F.sha2(F.concat("role", F.lit("\n"), "text"), 256).alias("content"),
                          (~F.col("text").rlike(ANY)).alias("blank"),
                          (~F.col("text").rlike(last_mark)).alias("cut_off"))
    in_order = Window.partitionBy("conv").orderBy("place")
    copies = Window.partitionBy("conv", "content").orderBy("place")
    return (judged.withColumn("copy", F.row_number().over(copies))
            .withColumn("follows", F.concat(F.lag("initial").over(in_order), "initial"))
            .withColumn("fault", F.when(F.col("blank"), "blank").when(F.col("copy") > 1, "duplicate")
                        .when(F.col("cut_off"), "truncated")))


def repair_plans(turns: DataFrame) -> DataFrame:
    """Per conversation its faults by kind, and the ``cost`` and initials of its cheapest ``edits``."""
    plain = F.when(F.col("initial").isin(*"sua"), F.col("initial"))
    cut_off = F.col("fault") == "truncated"
    code = (F.when(F.col("fault").isin("blank", "duplicate"), UNUSABLE)
            .when(cut_off, F.coalesce(F.upper(plain), F.lit(OTHER_CUT_OFF)))
            .otherwise(F.coalesce(plain, F.lit(OTHER_ROLE))))
    codes = F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", code.alias("code")))),
                                     lambda c: c["code"]), "")
    count = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    gaps = F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn"))
    found = with_faults(turns).groupBy("conv").agg(
        F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), *count,
        F.count_if(~F.col("follows").isin("su", "ua", "au")).alias("illegal"), codes.alias("codes"))
    return found.withColumn("plan", plan_edits("codes")).select("*", "plan.*").drop("codes", "plan")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns that the edits leave, as (``conv``, ``position``, ``edit``, ``role``, ``text``).

    Positions count from 1.  An inserted turn has an empty text, to be written anew.
    """
    steps = plans.select("conv", F.length(F.replace("edits", F.lit(DELETE), F.lit(""))).alias("n_left"),
                         F.posexplode(F.split("edits", "")).alias("step", "edit")).where("edit != ''")
    before = Window.partitionBy("conv").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    placed = (steps.withColumn("place", F.when(F.col("edit") != INSERT, F.count_if(F.col("edit") != INSERT).over(before)))
              .withColumn("position", F.count_if(F.col("edit") != DELETE).over(before))
              .where(F.col("edit") != DELETE))
    # An odd number of turns begins with the system's; users and assistants take turns after it.
    by_user = (F.col("position") - F.col("n_left")) % 2 != 0
    new_role = F.when(F.col("edit") != KEEP, F.when(by_user, ROLES["u"]).otherwise(ROLES["a"]))
    return (placed.join(turns.select("conv", "place", "role", "text"), ["conv", "place"], "left")
            .select("conv", "position", "edit", F.coalesce(new_role, "role").alias("role"),
                    F.coalesce("text", F.lit("")).alias("text")))


def repair_chats(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Plans and repaired turns of all conversations: see ``repair_plans`` and ``repaired_turns``.

    ``conv`` in both is a struct of the conversation's id, so that rows without an id are a
    conversation too.  Turns are read in the order of ``turn`` (null first), then role and text;
    repeated rows are duplicates.  A null role is of no known kind, and a null text is blank.
    Blank and duplicate turns are always deleted.  No turns give no conversations.

    A long conversation passes through one task in order, but only the initials of its turns
    and edits are held together, never its texts.
    """
    order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    numbered = staged(turns.select(
        F.struct(F.col(key)).alias("conv"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit(" ")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .withColumn("place", F.row_number().over(order)), "numbered-turns")
    plans = staged(repair_plans(numbered), "repair-plans")
    return plans, repaired_turns(numbered, plans)
