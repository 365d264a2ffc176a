"""Slow drift of long recordings: low-pass filters with bands of any width, over many tasks.

The filter is written as a sum of first-order parts, one per pole, each of which remembers a
single complex number. That keeps very narrow bands accurate, and it lets a recording be cut:
every block is filtered from rest, the few remembered numbers are carried from block to block,
and a second pass over the blocks starts from them. No block needs the samples of another.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.config import hot_key_rows, small_side
from roadlens.functions.columns import sample_order
from roadlens.operators.quantiles import range_numbered, split_hot
from roadlens.schema import KEY, MOTION, TIME

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = [*MOTION, "Speed"]
DRIFT_SCHEMA = "bookingID long, seq long, second double, channel string, value double, drift double, corrected double"


class LowPass:
    """Butterworth low-pass of any order; ``cutoff`` is a fraction of the Nyquist frequency.

    With poles ``p`` and weights ``r``: ``s[n] = p * s[n-1] + x[n]`` and
    ``y[n] = direct * x[n] + sum(r * s[n])``.
    """

    def __init__(self, order: int, cutoff: float):
        if not 0 < cutoff < 1:
            raise ValueError("cutoff must lie strictly between 0 and 1")
        angles = np.pi * (2 * np.arange(order) + order + 1) / (2 * order)
        analogue = np.tan(np.pi * cutoff / 2) * np.exp(1j * angles)
        self.p = (1 + analogue) / (1 - analogue)
        gain = np.prod(-analogue / (1 - analogue))
        apart = 1 - self.p[None, :] / self.p[:, None]
        np.fill_diagonal(apart, 1)
        self.r = gain * (1 + 1 / self.p) ** order / apart.prod(axis=1)
        self.direct = float((gain / np.prod(-self.p)).real)

    def run(self, x: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filtered ``x`` and what the poles remember after it, given what they did before it."""
        y, after = self.direct * x, np.empty_like(before)
        for k, (p, r) in enumerate(zip(self.p, self.r, strict=True)):
            s = x.astype(complex)
            s[0] += p * before[k]
            step = 1
            while step < len(s) and abs(p) ** step > 1e-20:  # sums over 2, 4, 8, ... samples
                s[step:] += p**step * s[:-step]
                step *= 2
            y += (r * s).real
            after[k] = s[-1]
        return y, after

    def both_ways(self, x: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``x`` filtered forwards and then backwards, and what the poles remember after each way."""
        y, ahead = self.run(x, left)
        z, behind = self.run(y[::-1], right)
        return z[::-1], ahead, behind

    def carry(self, lengths: np.ndarray, ahead: np.ndarray, behind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What the poles remember before each of a recording's blocks, forwards and backwards,
        from what they remember when every block is filtered from rest."""
        left, right = np.zeros_like(ahead), np.zeros_like(behind)
        for i in range(1, len(lengths)):
            left[i] = ahead[i - 1] + self.p ** lengths[i - 1] * left[i - 1]
        pairs = self.p[:, None] * self.p[None, :]
        for i in range(len(lengths) - 1, 0, -1):
            n = lengths[i]
            echo = ((1 - pairs**n) / (1 - pairs)) @ (self.r * self.p * left[i])
            right[i - 1] = behind[i] + echo + self.p**n * right[i]
        return left, right


def _deviations(pdf, channel: str, mean: float) -> np.ndarray:
    return np.nan_to_num(pdf[channel].to_numpy("float64", na_value=np.nan) - mean)


def _numbers(z: np.ndarray) -> list[float]:
    return np.ascontiguousarray(z).view(float).tolist()


def _remembered(column) -> np.ndarray:
    return np.array(column.tolist(), float).view(complex)


def _rows(pdf, channel: str, drift):
    import pandas as pd

    value = pdf[channel].to_numpy("float64", na_value=np.nan)
    return pd.DataFrame(
        {KEY: pdf[KEY].to_numpy(), "seq": pdf["seq"].to_numpy(), TIME: pdf[TIME].to_numpy("float64"), "channel": channel,
         "value": value, "drift": drift, "corrected": value - drift}
    )


def sensor_drift(samples: DataFrame, cutoff: float = 0.0003, order: int = 5, block_rows: int | None = None) -> DataFrame:
    """``(bookingID, seq, second, channel, value, drift, corrected)`` for the six motion channels.

    drift is the channel's mean plus its deviations, filtered forwards and then backwards, each
    time from rest; a missing value counts as the mean, and a channel without values has no
    drift. corrected is value minus drift. Samples without a second are left out. Recordings of
    more than ``block_rows`` samples (default: the limit for oversized trips) are cut into blocks.
    """
    limit = block_rows or hot_key_rows(samples.sparkSession)
    design = LowPass(order, cutoff)
    timed = samples.where(F.col(TIME).isNotNull()).select(KEY, TIME, *ORDER)
    ordinary, long = split_hot(timed, KEY, limit)

    def whole(pdf):
        import pandas as pd

        pdf = pdf.sort_values([TIME, *ORDER], na_position="last", kind="mergesort").reset_index(drop=True)
        pdf, rest, parts = pdf.assign(seq=range(len(pdf))), np.zeros(order, complex), []
        for channel in MOTION:
            mean = pdf[channel].mean()
            parts.append(_rows(pdf, channel, mean + design.both_ways(_deviations(pdf, channel, mean), rest, rest)[0]))
        return pd.concat(parts, ignore_index=True)

    found = ordinary.groupBy(KEY).applyInPandas(whole, DRIFT_SCHEMA)
    if long is None:
        return found
    means = long.groupBy(KEY).agg(*[F.avg(c).alias(f"_mean_{c}") for c in MOTION])
    rows = range_numbered(long, [KEY], sample_order(ORDER), "seq").withColumn("_block", F.floor(F.col("seq") / limit))
    rows = rows.join(small_side(means), KEY)  # one row per oversized recording

    def from_rest(pdf):
        import pandas as pd

        pdf, rest, parts = pdf.sort_values("seq"), np.zeros(order, complex), []
        for channel in MOTION:
            _, ahead, behind = design.both_ways(_deviations(pdf, channel, pdf[f"_mean_{channel}"].iloc[0]), rest, rest)
            parts.append((pdf[KEY].iloc[0], pdf["_block"].iloc[0], channel, len(pdf), _numbers(ahead), _numbers(behind)))
        return pd.DataFrame(parts, columns=[KEY, "_block", "channel", "n", "ahead", "behind"])

    def carried(pdf):
        pdf = pdf.sort_values("_block")
        left, right = design.carry(pdf["n"].to_numpy(), _remembered(pdf["ahead"]), _remembered(pdf["behind"]))
        return pdf.assign(ahead=[_numbers(z) for z in left], behind=[_numbers(z) for z in right])

    def resumed(pdf, states):
        import pandas as pd

        pdf, states, parts = pdf.sort_values("seq"), states.set_index("channel"), []
        for channel in MOTION:
            mean, state = pdf[f"_mean_{channel}"].iloc[0], states.loc[[channel]]
            left, right = _remembered(state["ahead"])[0], _remembered(state["behind"])[0]
            parts.append(_rows(pdf, channel, mean + design.both_ways(_deviations(pdf, channel, mean), left, right)[0]))
        return pd.concat(parts, ignore_index=True)

    schema = "bookingID long, _block long, channel string, n long, ahead array<double>, behind array<double>"
    ends = rows.groupBy(KEY, "_block").applyInPandas(from_rest, schema)
    starts = ends.groupBy(KEY, "channel").applyInPandas(carried, schema)  # a few numbers per block
    blocks = rows.groupBy(KEY, "_block").cogroup(starts.groupBy(KEY, "_block"))
    return found.unionByName(blocks.applyInPandas(resumed, DRIFT_SCHEMA))
