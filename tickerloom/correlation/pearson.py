"""Task-local NumPy routines for calendar-aligned returns and pairwise-complete Pearson correlations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tickerloom.distributed.groups import flatten

# A variance below this fraction of its sum of squares is unreliable due to catastrophic cancellation.
MIN_RELIABLE_VARIANCE = 1e-6


@dataclass(frozen=True)
class Returns:
    """A series-by-date matrix of returns. `values` is zero wherever the `defined` mask is false."""

    values: np.ndarray
    defined: np.ndarray

    def __getitem__(self, index) -> "Returns":
        return Returns(self.values[index], self.defined[index])


def unpack_returns(series: pa.RecordBatch, fill: bool = True) -> Returns:
    """Compute returns from packed series that share a calendar.

    With `fill`, closes are forward-filled to the end of the calendar, so a missing close gives a zero return.
    Returns are undefined up to and including the first close, and after a close of zero.
    """
    shape = (len(series), series["length"][0].as_py())
    row, position = flatten(series["positions"])
    _, close = flatten(series["closes"])
    prev_close = np.where(np.diff(row, prepend=-1) == 0, np.roll(close, 1), 0.0)
    has_return = prev_close != 0
    if fill:
        mask_toggles = np.zeros((shape[0], shape[1] + 1), dtype=bool)
        mask_toggles[row, position + 1] = (close != 0) != has_return
        defined = np.logical_xor.accumulate(mask_toggles, axis=1)[:, :-1]
    else:
        has_return &= np.roll(position, 1) == position - 1
        defined = np.zeros(shape, dtype=bool)
        defined[row, position] = has_return
    values = np.zeros(shape)
    values[row[has_return], position[has_return]] = (
        close[has_return] / prev_close[has_return] - 1
    )
    return Returns(values, defined)


def correlate(left: Returns, right: Returns) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping date count and the correlation on those dates for every left-right pair.

    Correlations are rounded to four decimals. They are NaN with fewer than two dates or if either side is constant.

    For numerical stability, each series is shifted by its value on a date that the pair shares. Its last valid
    date nearly always qualifies. Pairs that still lose precision are recomputed in batches, one per shared date.
    """
    count, result, unreliable = _from_sums(
        _shift_returns(left, _last_valid_indices(left)),
        _shift_returns(right, _last_valid_indices(right)),
    )
    while unreliable.any():
        i, j = np.unravel_index(unreliable.argmax(), unreliable.shape)
        date_index = np.flatnonzero(left.defined[i] & right.defined[j])[-1]
        rows = np.flatnonzero(unreliable.any(axis=1) & left.defined[:, date_index])
        columns = np.flatnonzero(unreliable.any(axis=0) & right.defined[:, date_index])
        result[np.ix_(rows, columns)] = _from_sums(
            _shift_returns(left[rows], date_index),
            _shift_returns(right[columns], date_index),
        )[1]
        unreliable[np.ix_(rows, columns)] = False
    return count.astype(np.int64), np.round(result, 4) + 0.0


def correlate_pairs(left: Returns, right: Returns) -> np.ndarray:
    """Compute row-wise correlations between `left` and `right`, using the same definition as `correlate`."""
    overlap = left.defined & right.defined
    x, y = (Returns(side.values, overlap) for side in (left, right))
    x, y = (_shift_returns(side, _last_valid_indices(side)).values for side in (x, y))
    count = overlap.sum(axis=1)
    sum_x = x.sum(axis=1)
    sum_y = y.sum(axis=1)
    with np.errstate(all="ignore"):
        sq_dev_x = np.vecdot(x, x) - sum_x**2 / count
        sq_dev_y = np.vecdot(y, y) - sum_y**2 / count
        return (
            np.round(
                (np.vecdot(x, y) - sum_x * sum_y / count)
                / np.sqrt(sq_dev_x * sq_dev_y),
                4,
            )
            + 0.0
        )


def _last_valid_indices(returns: Returns) -> np.ndarray:
    return returns.defined.shape[1] - 1 - returns.defined[:, ::-1].argmax(axis=1)


def _shift_returns(returns: Returns, date_indices: np.ndarray | int) -> Returns:
    values = (
        returns.values
        - returns.values[np.arange(len(returns.values)), date_indices][:, None]
    )
    values *= returns.defined
    return Returns(values, returns.defined)


def _from_sums(
    left: Returns, right: Returns
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the overlap count, the correlation and a precision-loss flag for every pair."""
    # The validity masks change on few dates. Pre-aggregating the segments between those dates keeps all
    # but one of the matrix products small.
    defined = np.vstack([left.defined, right.defined])
    starts = np.flatnonzero(
        np.append(True, (defined[:, 1:] != defined[:, :-1]).any(axis=0))
    )
    left_mask = left.defined[:, starts].astype(float)
    right_mask = right.defined[:, starts].astype(float)
    count = (left_mask * np.diff(starts, append=defined.shape[1])) @ right_mask.T

    with np.errstate(all="ignore"):
        x, xx = (
            np.add.reduceat(values, starts, axis=1) @ right_mask.T
            for values in (left.values, left.values**2)
        )
        y, yy = (
            left_mask @ np.add.reduceat(values, starts, axis=1).T
            for values in (right.values, right.values**2)
        )
        sq_dev_x = xx - x * x / count
        sq_dev_y = yy - y * y / count
        result = (left.values @ right.values.T - x * y / count) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
        computable = (count >= 2) & (xx > 0) & (yy > 0)
        result[~computable] = np.nan
        reliable = (sq_dev_x > MIN_RELIABLE_VARIANCE * xx) & (
            sq_dev_y > MIN_RELIABLE_VARIANCE * yy
        )
    return count, result, computable & ~reliable


def standardize(values: np.ndarray) -> np.ndarray:
    """Centre each series and scale it to unit norm. A constant series becomes NaN."""
    shifted = values - values[..., :1]
    centred = shifted - shifted.mean(axis=-1, keepdims=True)
    return centred / np.linalg.norm(centred, axis=-1, keepdims=True)
