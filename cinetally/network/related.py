"""Exact top-k search for titles with similar crews, without an all-pairs comparison.

Prolific people can share very many titles, so a self-join on person is not feasible. Instead, each
distinct crew is split into three parts, with members ordered by descending crew count:

* the *head* is the first few members, which for most crews is all of them;
* the *middle* is any remaining hubs (members of many crews);
* the *tail* is the rest, who each belong to few crews.

The intersection of two crews either lies in both heads, includes a tail member, or else includes a
middle member. Each case has its own candidate search. All of them rely on the same property: among
crews with the same intersection with a given crew, the smallest are the most similar, so only the
first few can reach the top k. A search may undercount the overlap of a pair covered by another
search, so the true overlap is the maximum across searches.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinetally.functions.lists import crew_members
from cinetally.operators.joins import lookup_join, suffix_columns, tiled_join
from cinetally.operators.ranking import top_per_group
from cinetally.operators.unions import stack
from cinetally.storage.workspace import stage, stage_with_metrics

# A head of this size has 57 subsets of two or more people.
HEAD_SIZE = 6

# A person in more distinct crews than this is a hub.
HUB_CREW_THRESHOLD = 200

# Teams of up to this many people (1,013 subsets) are searched by subset enumeration, like heads.
MAX_NARROW_TEAM_SIZE = 10

_SUBSET_KEYS = ["digest_high", "digest_low"]
_PAIR_COLUMNS = ["crew_a", "crew_b", "size_a", "size_b"]


def find_related_titles(
    crew: DataFrame,
    size: int = 5,
    head_size: int = HEAD_SIZE,
    busy_crews: int = HUB_CREW_THRESHOLD,
) -> DataFrame:
    """For each title, return the ``size`` most similar titles sharing at least two people with it.

    ``similarity`` is the Jaccard index of the two crews; ties go to the smaller id. ``head_size``
    and ``busy_crews`` (the hub threshold) only affect performance, never the result.
    """
    # Keep one extra match throughout, because each title also matches itself.
    top_k = size + 1
    titles, crews = _deduplicate_crews(crew)
    # A crew's id is its smallest title id, so the top titles always belong to the top crews.
    top_crews = _find_most_similar_crews(
        _split_crew_members(crews, head_size, busy_crews), head_size, top_k
    )
    first_titles = top_per_group(titles, ["crew"], ["title"], top_k).selectExpr(
        "crew AS crew_b", "tconst AS related_tconst"
    )
    related_by_crew = lookup_join(top_crews.drop("place"), first_titles, "crew_b")
    candidates = lookup_join(
        titles.withColumnRenamed("crew", "crew_a"), related_by_crew, "crew_a"
    )
    order_by = [F.desc("similarity"), "related_tconst"]
    top_titles = top_per_group(
        candidates.filter("tconst <> related_tconst"), ["title"], order_by, size
    )
    return top_titles.select(
        "tconst", "place", "related_tconst", "shared_people", "similarity"
    )


def _deduplicate_crews(crew: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (tconst, title, crew) and distinct (crew, members), with ids in ``tconst`` order."""
    titles = crew.select("tconst", F.sort_array(crew_members()).alias("members"))
    titles = stage(
        titles.orderBy("tconst").withColumn("title", F.monotonically_increasing_id())
    )
    titles = titles.filter(F.size("members") > 1)
    crews = stage(titles.groupBy("members").agg(F.min("title").alias("crew")))
    return stage(lookup_join(titles, crews, "members").drop("members")), crews


def _split_crew_members(crews: DataFrame, head_size: int, busy_crews: int) -> DataFrame:
    """Split each crew into (crew, size, head, middle, tail), with the head sorted by id."""
    memberships = crews.selectExpr(
        "crew", "size(members) AS size", "explode(members) AS nconst"
    )
    crew_counts = memberships.groupBy("nconst").agg(F.count("*").alias("crews"))
    members_by_frequency = F.sort_array(
        F.collect_list(F.struct("crews", "nconst")), asc=False
    )["nconst"]
    large_crews = (
        lookup_join(memberships.filter(f"size > {head_size}"), crew_counts, "nconst")
        .groupBy("crew")
        .agg(
            members_by_frequency.alias("members"),
            F.expr(f"count_if(crews > {busy_crews}) AS busy"),
        )
    )
    return (
        stack([large_crews, crews.filter(F.size("members") <= head_size)])
        .withColumn("before_tail", F.expr(f"int(greatest(busy, {head_size}))"))
        .selectExpr(
            "crew",
            "size(members) AS size",
            f"sort_array(slice(members, 1, {head_size})) AS head",
            f"slice(members, {head_size} + 1, before_tail - {head_size}) AS middle",
            "slice(members, before_tail + 1, size(members)) AS tail",
        )
    )


def _find_most_similar_crews(
    split_crews: DataFrame, head_size: int, top_k: int
) -> DataFrame:
    """Return each crew's top matches, itself included, with overlap, similarity and rank."""
    split_crews, metrics = stage_with_metrics(
        split_crews, middles=F.count_if(F.size("middle") > 0)
    )
    candidate_dfs = [
        split_crews.select("crew", "crew", "size", "size", "size").toDF(
            *_PAIR_COLUMNS, "shared"
        ),
        _head_candidates(split_crews, head_size, top_k),
        _tail_candidates(split_crews.withColumn("head", F.concat("head", "middle"))),
    ]
    if metrics["middles"]:
        current_matches = stage(_top_matches(candidate_dfs, top_k))
        candidate_dfs = [
            current_matches,
            _middle_candidates(split_crews, current_matches, top_k),
        ]
    return _top_matches(candidate_dfs, top_k).withColumnRenamed(
        "shared", "shared_people"
    )


def _top_matches(candidate_dfs: list[DataFrame], top_k: int) -> DataFrame:
    pairs = (
        stack(df.select(*_PAIR_COLUMNS, "shared") for df in candidate_dfs)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.max("shared").cast("int").alias("shared"))
        .withColumn("similarity", F.expr("shared / (size_a + size_b - shared)"))
    )
    return top_per_group(pairs, ["crew_a"], [F.desc("similarity"), "crew_b"], top_k)


def _explode_subsets(
    rows: DataFrame, array_col: str, max_size: int, *kept: str
) -> DataFrame:
    """Explode the sorted ``array_col`` into subsets of two or more, with their size as ``shared``."""
    # Key each subset by a 128-bit digest of the members its bitmask selects; nulls are skipped.
    masked_members = ", ".join(
        f"if(getbit(mask, {i}) = 1, {array_col}[{i}], NULL)" for i in range(max_size)
    )
    digests = [
        f"xxhash64({seed}, {masked_members}) AS {name}"
        for seed, name in enumerate(_SUBSET_KEYS)
    ]
    return (
        rows.withColumn(
            "mask", F.expr(f"explode(sequence(3, shiftleft(1, size({array_col})) - 1))")
        )
        .filter("bit_count(mask) > 1")
        .selectExpr(*kept, "bit_count(mask) AS shared", *digests)
    )


def _head_candidates(split_crews: DataFrame, head_size: int, top_k: int) -> DataFrame:
    """For each subset of a crew's head, find the smallest crews whose heads also contain it."""
    subsets = _explode_subsets(split_crews, "head", head_size, "crew", "size")
    return _join_top_crews_per_subset(subsets, subsets, top_k).filter(
        "crew_a <> crew_b"
    )


def _join_top_crews_per_subset(
    query_subsets: DataFrame, crew_subsets: DataFrame, top_k: int
) -> DataFrame:
    top_crews = top_per_group(
        crew_subsets.drop("shared"), _SUBSET_KEYS, ["size", "crew"], top_k
    )
    with_counts = top_crews.withColumn(
        "holders", F.count("*").over(Window.partitionBy(_SUBSET_KEYS))
    )
    candidates = suffix_columns(
        with_counts.filter("holders > 1"), "b", *_SUBSET_KEYS
    ).hint("merge")
    return lookup_join(
        suffix_columns(query_subsets, "a", "shared", *_SUBSET_KEYS),
        candidates,
        _SUBSET_KEYS,
    )


def _tail_candidates(split_crews: DataFrame) -> DataFrame:
    """Return the crew pairs, in both directions, that share a member of either crew's tail."""
    memberships = split_crews.selectExpr(
        "crew", "size", "head", "posexplode(concat(head, tail)) AS (seat, nconst)"
    ).selectExpr("crew", "size", "head", "nconst", "seat >= size(head) AS in_tail")
    tail_members = memberships.filter("size > size(head) AND in_tail")
    matches = suffix_columns(tail_members, "a", "nconst").join(
        suffix_columns(memberships, "b", "nconst"), "nconst"
    )
    # A member of both tails already matches in both directions, so mirror only the other matches.
    symmetric_pairs = matches.selectExpr(
        "size(array_intersect(head_a, head_b)) AS in_heads",
        "stack(2, crew_a, crew_b, size_a, size_b, true, crew_b, crew_a, size_b, size_a, "
        "NOT in_tail_b) AS (crew_a, crew_b, size_a, size_b, counts)",
    )
    return (
        symmetric_pairs.filter("counts")
        .groupBy(*_PAIR_COLUMNS)
        .agg((F.max("in_heads") + F.count("*")).alias("shared"))
        .filter("shared > 1")
    )


def _middle_candidates(
    split_crews: DataFrame, current_matches: DataFrame, top_k: int
) -> DataFrame:
    """Pair each crew with the smallest crews of teams that overlap enough to reach its top k.

    A *team* is a group of crews with the same head and middle, such as the episodes of a series
    with a fixed staff and changing guests. Teams are compared once, regardless of their crew count.
    A crew's k-th match in ``current_matches`` sets the minimum overlap (``needs``) for a better one.
    """
    min_overlaps = current_matches.filter(f"place = {top_k}").selectExpr(
        "crew_a AS crew",
        "ceil(shared * bigint(size_a) / (size_a + size_b - shared)) AS needs",
    )
    memberships = split_crews.selectExpr(
        "crew", "explode(concat(head, middle)) AS nconst"
    )
    middle_members = split_crews.selectExpr("explode(middle) AS nconst").distinct()
    eligible_crews = split_crews.join(
        lookup_join(memberships, middle_members, "nconst"), "crew", "left_semi"
    )
    teams, metrics = stage_with_metrics(
        eligible_crews.join(min_overlaps, "crew", "left")
        .groupBy("head", "middle")
        .agg(F.min("crew").alias("team"), F.expr("min(greatest(needs, 2)) AS needs"))
        .withColumn("staff", F.sort_array(F.concat("head", "middle"))),
        wide=F.count_if(F.size("staff") > MAX_NARROW_TEAM_SIZE),
    )
    crews = stage(
        lookup_join(split_crews.drop("tail"), teams, ["head", "middle"]).drop(
            "head", "middle"
        )
    )
    top_crews = top_per_group(crews, ["team"], ["size", "crew"], top_k)

    is_narrow = F.size("staff") <= MAX_NARROW_TEAM_SIZE
    query_subsets = _explode_subsets(
        teams.filter(is_narrow), "staff", MAX_NARROW_TEAM_SIZE, "team", "needs"
    )
    crew_subsets = _explode_subsets(
        top_crews.filter(is_narrow), "staff", MAX_NARROW_TEAM_SIZE, "crew", "size"
    )
    candidate_dfs = [
        _join_top_crews_per_subset(
            query_subsets.filter("shared >= needs"), crew_subsets, top_k
        )
    ]
    if metrics["wide"]:
        candidate_dfs.append(
            lookup_join(
                _find_wide_team_pairs(teams), suffix_columns(top_crews, "b"), "team_b"
            )
        )
    candidates = stack(
        df.select("team_a", "shared", "crew_b", "size_b") for df in candidate_dfs
    )
    top_candidates = top_per_group(
        candidates.distinct(), ["team_a", "shared"], ["size_b", "crew_b"], top_k
    )
    return lookup_join(suffix_columns(crews, "a"), top_candidates, "team_a")


def _find_wide_team_pairs(teams: DataFrame) -> DataFrame:
    """Return (team_a, team_b, shared) where either team is wide and a's minimum overlap is met.

    Uses positional filtering: two teams are matched on their least frequent shared member. All
    other shared members precede that one in both teams, so its ``depth`` gives an upper bound on
    the overlap before the ``staff`` arrays are intersected.
    """
    memberships = teams.selectExpr(
        "*", "posexplode(concat(head, middle)) AS (seat, nconst)"
    ).selectExpr(
        "nconst",
        "team",
        "needs",
        "staff",
        "greatest(seat + 1, size(head)) AS depth",
        "seat >= size(head) AS in_middle",
        f"size(staff) > {MAX_NARROW_TEAM_SIZE} AS wide",
    )
    left = suffix_columns(memberships.filter("depth >= needs"), "a", "nconst")
    right = suffix_columns(memberships, "b", "nconst")
    matches = stack(
        tiled_join(left.filter(left_filter), right.filter(right_filter), "nconst")
        for left_filter, right_filter in [
            ("in_middle_a AND wide_a", "true"),
            ("in_middle_a AND NOT wide_a", "wide_b"),
            ("NOT in_middle_a AND wide_a", "in_middle_b"),
            ("NOT in_middle_a AND NOT wide_a", "in_middle_b AND wide_b"),
        ]
    )
    overlap_expr = (
        "if(depth_b >= needs_a, size(array_intersect(staff_a, staff_b)), 0) AS shared"
    )
    return matches.selectExpr("team_a", "team_b", "needs_a", overlap_expr).filter(
        "shared >= needs_a"
    )
