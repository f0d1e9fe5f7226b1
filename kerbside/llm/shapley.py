"""Shapley values as the exact solution of a constrained least-squares problem.

The values are the additive model that best fits all coalition payoffs under the Shapley kernel, subject
to summing to the payoff of the grand coalition (Charnes et al., "Extremal Principle Solutions of Games
in Characteristic Function Form"). A coalition is a bitmask with bit ``i`` set for player ``i``.
"""

from fractions import Fraction
from math import comb

Matrix = list[list[Fraction]]


def shapley_weights(num_players: int) -> Matrix:
    """Return, for each player, the weight of each coalition's payoff in that player's Shapley value.

    The normal equations have the same matrix for every game, and a right-hand side that is linear in
    the payoffs. They are therefore solved once, in rational arithmetic, with one right-hand side per coalition.
    """
    grand_coalition = (1 << num_players) - 1
    # The unknowns are the Shapley values and one Lagrange multiplier. The last equation is the constraint.
    matrix = [[Fraction(0)] * num_players + [Fraction(1)] for _ in range(num_players)]
    matrix.append([Fraction(1)] * num_players + [Fraction(0)])
    rhs = [[Fraction(0)] * (grand_coalition + 1) for _ in matrix]
    for coalition in range(1, grand_coalition):
        members = [player for player in range(num_players) if coalition >> player & 1]
        kernel = Fraction(
            num_players - 1,
            comb(num_players, len(members))
            * len(members)
            * (num_players - len(members)),
        )
        for player in members:
            rhs[player][coalition] += kernel
            rhs[player][0] -= kernel
            for other in members:
                matrix[player][other] += kernel
    rhs[num_players][grand_coalition], rhs[num_players][0] = Fraction(1), Fraction(-1)
    return solve_linear_system(matrix, rhs)[:num_players]


def solve_linear_system(matrix: Matrix, rhs: Matrix) -> Matrix:
    """Solve ``matrix @ x == rhs`` for ``x`` by Gauss-Jordan elimination. The matrix must be invertible."""
    size, rows = len(matrix), [[*left, *right] for left, right in zip(matrix, rhs)]
    for col in range(size):
        pivot_idx = max(range(col, size), key=lambda i: abs(rows[i][col]))
        rows[col], rows[pivot_idx] = rows[pivot_idx], rows[col]
        pivot_row = [value / rows[col][col] for value in rows[col]]
        rows = [
            [value - row[col] * factor for value, factor in zip(row, pivot_row)]
            for row in rows
        ]
        rows[col] = pivot_row
    return [row[size:] for row in rows]
