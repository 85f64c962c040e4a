"""Spark expressions for an exact edit similarity check that remains efficient on long lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlab.llm.support.columns import let

LOOKAHEAD_WORDS = 64


def max_edit_distance(length_a: Column, length_b: Column, similarity: float) -> Column:
    """Return the largest edit distance at which texts of these lengths still meet `similarity`."""
    return F.floor(F.greatest(length_a, length_b) * (1 - similarity) + 1e-9).cast("int")


def is_edit_similar(
    a: Column, b: Column, similarity: float, min_bound_length: int = 0
) -> Column:
    """Check whether `1 - edit_distance / max_length` is at least `similarity`.

    Levenshtein distance takes quadratic time, so it is only computed for pairs not already accepted
    by `edit_distance_upper_bound`. The bound is tried when `a` has at least `min_bound_length`
    characters.
    """
    max_edits = max_edit_distance(F.length(a), F.length(b), similarity)
    passes_bound = (F.length(a) >= min_bound_length) & (
        edit_distance_upper_bound(a, b) <= max_edits
    )
    return passes_bound | (F.call_function("levenshtein", a, b, max_edits) >= 0)


def edit_distance_upper_bound(a: Column, b: Column) -> Column:
    """Compute an upper bound on the edit distance in linear time using greedy word alignment.

    Single-word substitutions and deletions are handled directly. After any other mismatch, the
    alignment resumes where the next two words of `a` occur in `b`.
    """
    return let(
        F.split(a, " "),
        lambda x: let(F.split(b, " "), lambda y: _greedy_alignment_cost(x, y)),
    )


def _greedy_alignment_cost(a: Column, b: Column) -> Column:
    """Return the character edit cost of greedily aligning two word arrays.

    The accumulator holds the position in `b`, the running cost, and the number of characters of `a`
    that are still unmatched.
    """

    def cost_up_to(acc: Column, target_pos: Column) -> Column:
        skipped = F.concat_ws(
            " ", F.slice(b, acc[0] + 1, target_pos - acc[0]), F.lit("")
        )
        return acc[1] + F.greatest(acc[2], F.length(skipped))

    def align_word(acc: Column, pos_a: Column) -> Column:
        pos_b, base_cost = acc[0], acc[1] + acc[2]
        word, next_word = a[pos_a], F.get(a, pos_a + 1)

        def advance_past(pos: Column, cost: Column) -> Column:
            return F.array(pos + 1, cost, F.lit(0))

        def matches_at(pos: Column) -> Column:
            return (F.get(b, pos) == word) & F.get(b, pos + 1).eqNullSafe(next_word)

        def skip_to(pos: Column) -> Column:
            return F.when(F.isnotnull(pos), advance_past(pos, cost_up_to(acc, pos)))

        substitution_cost = base_cost + F.greatest(
            F.length(word), F.length(F.get(b, pos_b))
        )
        unmatched_state = F.array(pos_b, acc[1], acc[2] + F.length(word) + 1)
        next_match = F.get(
            F.filter(F.sequence(pos_b, pos_b + LOOKAHEAD_WORDS), matches_at), 0
        )
        return (
            F.when(F.get(b, pos_b) == word, advance_past(pos_b, base_cost))
            .when(
                F.get(b, pos_b + 1) == next_word, advance_past(pos_b, substitution_cost)
            )
            .when(F.get(b, pos_b) == next_word, unmatched_state)
            .otherwise(F.coalesce(let(next_match, skip_to), unmatched_state))
        )

    positions = F.sequence(F.lit(0), F.size(a) - 1)
    initial_state = F.lit([0, 0, 0])
    return F.aggregate(
        positions, initial_state, align_word, lambda acc: cost_up_to(acc, F.size(b))
    )
