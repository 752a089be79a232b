"""Closed-form round-robin scheduling using the circle method.

With an even `num_seats`, there are `num_seats - 1` rounds. The last seat is fixed while the others
rotate half a circle each round. Each function works from a team's seat index without reading other
rows, so a league of any size can be scheduled row by row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)

_SHUFFLE_STEPS = 16


def slot_in_round(seat: Column, num_seats: Column, round_number: Column) -> Column:
    """Return a seat's game slot in a round. The two seats with the same slot play each other."""
    circle_size = num_seats - 1
    rotated_seat = pmod(seat - round_number * shiftright(num_seats, 1), circle_size)
    return when(seat == circle_size, 0).otherwise(
        least(rotated_seat, circle_size - rotated_seat)
    )


def meeting_round(seat: Column, other_seat: Column, num_seats: Column) -> Column:
    """Return the unique round in which two distinct seats play each other."""
    circle_size = num_seats - 1
    low = least(seat, other_seat)
    high = greatest(seat, other_seat)
    return when(high == circle_size, 2 * low).otherwise(low + high) % circle_size


def shuffled_seat(seat: Column, num_seats: Column, seed: Column) -> Column:
    """Return a seat's position in the pseudo-random permutation determined by `seed`.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012). Each step pairs seats by
    reflection, and a hash shared by both seats decides whether the pair swaps.
    """

    def swap_or_not(current: Column, step: Column) -> Column:
        partner = pmod(xxhash64(seed, step) % num_seats - current, num_seats)
        should_swap = xxhash64(seed, step, greatest(current, partner)) < 0
        return when(should_swap, partner).otherwise(current)

    return aggregate(lit(list(range(_SHUFFLE_STEPS))), seat.cast("bigint"), swap_or_not)
