"""Builders for small test tables. All symbols, prices and corrupt files are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from barsmith.schemas import MEASURES

NAN, INF = float("nan"), float("inf")
START = datetime(2024, 1, 1)
DAY = timedelta(days=1)
CSV_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"

_TIME = pa.timestamp("us")
_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_FLOAT = pa.float32()
_DOUBLE = pa.float64()
_KEY_FIELDS = {"ticker": _TEXT, "date": _TIME}
_VECTOR = pa.list_(_FLOAT)
_LAYER = pa.struct(
    {
        "w_ih": pa.list_(_VECTOR),
        "w_hh": pa.list_(_VECTOR),
        "b_ih": _VECTOR,
        "b_hh": _VECTOR,
    }
)
SCHEMAS = {
    "bars": {
        "date": _TIME,
        **dict.fromkeys(MEASURES, _FLOAT),
        "ticker": _TEXT,
        "exchange": _TEXT,
    },
    "bar_feed": {
        "feed_id": _LONG,
        "received_at": _TIME,
        **_KEY_FIELDS,
        "exchange": _TEXT,
        **dict.fromkeys(MEASURES, _DOUBLE),
    },
    "csv_files": {"path": _TEXT, "modified_at": _TIME, "content": _TEXT},
    "predictions": {
        "run_id": _LONG,
        "epoch": _INT,
        "split": _TEXT,
        "batch_no": _LONG,
        **_KEY_FIELDS,
    }
    | {"y": _FLOAT, "y_hat": _FLOAT},
    "forecasts": {
        "forecast_id": _LONG,
        "run_id": _LONG,
        "issued_at": _TIME,
        **_KEY_FIELDS,
        "y_hat": _FLOAT,
    },
    "training_runs": {
        "run_id": _LONG,
        "hidden_dim": _INT,
        "num_layers": _INT,
        "dropout": _DOUBLE,
        "lr": _DOUBLE,
    },
    "model_checkpoints": {
        "checkpoint_id": _LONG,
        "input_dim": _INT,
        "hidden_dim": _INT,
        "layers": pa.list_(_LAYER),
    }
    | {"fc_weight": _VECTOR, "fc_bias": _FLOAT},
}


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name]))


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each table to ``data_dir`` as Parquet, with its rows in random order."""
    for name, rows in tables.items():
        order = np.random.default_rng(0).permutation(len(rows))
        pq.write_table(
            to_arrow_table(name, [rows[index] for index in order]),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def write_tree(root: Path, contents: dict[str, str | bytes]) -> str:
    """Write each file in ``contents`` to its relative path under ``root``."""
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def make_bar_series(
    ticker, length, start=START, step=DAY, price=50.0, trend=0.0, faults=None
) -> list[dict]:
    """Generate a random walk of valid bars with a slow sinusoidal drift of amplitude ``trend``.

    ``faults`` maps a bar's index to field overrides for that bar.
    """
    rng = np.random.default_rng([length, *ticker.encode()])
    closes = price * np.exp(
        np.cumsum(rng.normal(0, 0.02, length) + trend * np.sin(np.arange(length) / 9))
    )
    rows = []
    for index, close in enumerate(closes.round(2).tolist()):
        offsets = close * rng.uniform(0.001, 0.03, 2)
        bar = {
            "open": close + offsets[0] / 2,
            "high": close + offsets[0],
            "low": close - offsets[1],
            "close": close,
        }
        bar |= {"adj_close": close * 0.9, "volume": float(rng.integers(1, 500) * 100)}
        key = {
            "ticker": ticker,
            "date": start + index * step,
            "exchange": ("nyse", "nasdaq")[len(ticker) % 2],
        }
        rows.append(key | bar | (faults or {}).get(index, {}))
    return rows


def make_csv_text(
    n_rows,
    header=CSV_HEADER,
    start=START,
    date_format="%Y-%m-%d",
    price=10,
    extra="",
    newline="\n",
) -> str:
    """Generate CSV text with ``n_rows`` data rows matching the columns of an arbitrary ``header``."""
    offsets = {"open": 0.1, "high": 0.5, "low": -0.5, "close": 0.0, "volume": 1000.0}
    column_names = [name.strip(' "\ufeff').lower() for name in header.split(",")]
    lines = [header]
    for index in range(n_rows):
        close = price + (index * 7 % 11) / 10
        fields = {name: f"{close + offset:.2f}" for name, offset in offsets.items()}
        fields["date"] = (start + index * DAY).strftime(date_format)
        lines.append(
            ",".join(
                fields.get(name, f"{close - 1:.2f}" if "adj" in name else extra)
                for name in column_names
            )
        )
    return newline.join(lines) + newline


def make_edge_case_tables() -> dict[str, list[dict]]:
    bars = make_edge_case_bars()
    return {
        "bars": bars,
        "bar_feed": make_edge_case_feed(bars),
        "csv_files": [
            {"path": path, "modified_at": START, "content": text}
            for path, text in make_edge_case_files().items()
        ],
        "predictions": make_edge_case_predictions(),
        "forecasts": make_edge_case_forecasts(bars),
        "training_runs": [
            {"run_id": run_id, "hidden_dim": 8 * run_id, "num_layers": 1, "lr": 0.01}
            for run_id in range(1, 6)
        ],
    }


def make_trending_tables() -> dict[str, list[dict]]:
    """Build series with a learnable trend mixed with edge-case series, plus three random-weight checkpoints."""
    trending_bars = [
        row
        for letter in "AHPTVXZ"
        for row in make_bar_series(f"{letter}TREND", 900, trend=0.008)
    ]
    edge_case_bars = [
        row
        for row in make_edge_case_bars()
        if row["ticker"] not in ("BUSY", "HUGEDEAR")
    ]
    checkpoints = [
        make_random_checkpoint(7, hidden_dim=5, layers=3),
        make_random_checkpoint(3, 4, 1, scale=3.0),
        make_random_checkpoint(5, 2, 2),
    ]
    return {"bars": trending_bars + edge_case_bars, "model_checkpoints": checkpoints}


def make_random_checkpoint(
    checkpoint_id: int, hidden_dim: int, layers: int, scale: float = 0.5
) -> dict:
    rng = np.random.default_rng(checkpoint_id)

    def sample_weights(*shape):
        return rng.normal(0, scale, shape).tolist()

    gate_dim = 4 * hidden_dim
    layer_weights = [
        {
            "w_ih": sample_weights(gate_dim, input_dim),
            "w_hh": sample_weights(gate_dim, hidden_dim),
            "b_ih": sample_weights(gate_dim),
            "b_hh": sample_weights(gate_dim),
        }
        for input_dim in [30] + [hidden_dim] * (layers - 1)
    ]
    metadata = {
        "checkpoint_id": checkpoint_id,
        "input_dim": 30,
        "hidden_dim": hidden_dim,
    }
    return metadata | {
        "layers": layer_weights,
        "fc_weight": sample_weights(hidden_dim),
        "fc_bias": sample_weights(),
    }


def make_edge_case_bars() -> list[dict]:
    flat_bar = dict.fromkeys(MEASURES[:5], 7.3) | {"volume": 300.0}
    all_series = [
        make_bar_series(
            "BUSY",
            2600,
            step=timedelta(seconds=1.5),
            faults={0: {"date": datetime(1970, 1, 1)}},
        ),
        *(
            make_bar_series(f"LEN{length}", length)
            for length in (1, 2, 59, 60, 148, 149, 169, 170)
        ),
        *(
            make_bar_series(ticker, 175)
            for ticker in ("busy", "É ^+", "O'Q\\", "", "\uffee", "\U0001d518")
        ),
        make_bar_series("OLD", 230, start=datetime(1989, 11, 20)),
        make_bar_series("ANCIENT", 70, start=datetime(1985, 1, 1)),
        make_bar_series(
            "MOVED", 180, faults={index: {"exchange": "sp500"} for index in range(90)}
        ),
        make_bar_series(
            "SPLIT",
            180,
            faults={index: {"close": 500.0 + index} for index in range(80, 120)},
        ),
        make_bar_series("NANFIRST", 70, faults={0: {"close": NAN}}),
        make_bar_series("NANCLOSE", 240, faults={200: {"close": NAN}}),
        make_bar_series("NANLAST", 130, faults={129: {"close": NAN}}),
        make_bar_series("NANLOW", 130, faults={5: {"low": NAN}}),
        make_bar_series("NANOPEN", 180, faults={100: {"open": NAN}}),
        make_bar_series("INFHIGH", 130, faults={60: {"high": INF}}),
        make_bar_series("INFVOLUME", 130, faults={60: {"volume": INF}}),
        make_bar_series("MINUSINF", 130, faults={60: {"close": -INF}}),
        make_bar_series("ZERO", 130, faults={70: {"close": 0.0}}),
        make_bar_series(
            "ZEROQUIET",
            190,
            faults={70: {"close": 0.0}, 71: {"close": -0.0}, 72: {"volume": 0.0}},
        ),
        make_bar_series("NEGATIVE", 180, price=-20.0),
        make_bar_series(
            "CROSSED",
            180,
            faults={90: {"high": 1.0, "low": 99.0}, 95: {"volume": -500.0}},
        ),
        make_bar_series("FLAT", 130, faults=dict.fromkeys(range(130), flat_bar)),
        make_bar_series("SPELL", 200, faults=dict.fromkeys(range(100, 114), flat_bar)),
        make_bar_series("HUGECHEAP", 180, price=5.0, faults={100: {"high": 3.4e38}}),
        make_bar_series("HUGEDEAR", 180, price=5000.0, faults={100: {"high": 3.4e38}}),
        make_bar_series(
            "HUGEVOLUME",
            130,
            faults={index: {"volume": 3.0e38} for index in range(60, 66)},
        ),
    ]
    return [row for series in all_series for row in series]


def make_edge_case_feed(bars: list[dict]) -> list[dict]:
    """Build feed messages in ``feed_id`` order, followed by redelivered duplicates."""
    rng = np.random.default_rng(1)
    feed_start = datetime(2025, 3, 1)
    daily_tickers = ("LEN1", "LEN2", "LEN148", "ZERO", "NANLAST", "é ^+", "NEW")
    new_bars = [
        *make_bar_series("BUSY", 400, feed_start, timedelta(seconds=0.25)),
        *(
            row
            for ticker in daily_tickers
            for row in make_bar_series(ticker, 70, feed_start)
        ),
        *make_bar_series("BRIEF", 3, feed_start),
    ]
    messages = sorted(new_bars, key=lambda row: row["date"])
    for index in rng.choice(len(messages) - 9, 40, replace=False):
        messages.insert(index + 9, messages.pop(index))
    overrides = [
        {"close": NAN},
        {"volume": None},
        {"ticker": None},
        {"exchange": None},
        {"date": None},
        {"open": INF},
    ]
    overrides += [
        {"open": 1e300},
        {"close": 0.0},
        {"close": -3.0},
        {"date": datetime(1970, 1, 1)},
        {"close": 61.5},
        {},
    ]
    for i in range(60):
        index = int(rng.integers(len(messages)))
        messages.insert(
            int(rng.integers(index, len(messages))) + 1,
            messages[index] | overrides[i % len(overrides)],
        )
    bars_by_key = {(row["ticker"], row["date"]): row for row in bars}
    messages.insert(100, bars_by_key["LEN170", START + 20 * DAY] | {"close": INF})
    messages.insert(500, bars_by_key["MOVED", START + 60 * DAY] | {"close": 48.0})
    messages.insert(700, bars_by_key["OLD", datetime(1990, 2, 1)])
    feed_rows = [
        row | {"feed_id": 10 * n, "received_at": feed_start + n * DAY / 20}
        for n, row in enumerate(messages)
    ]
    return feed_rows + [feed_rows[index] for index in rng.choice(len(feed_rows), 40)]


def make_edge_case_files() -> dict[str, str | None]:
    # Synthetic lines, deliberately corrupted for the tests.
    edge_case_lines = [
        "",
        "  \t",
        CSV_HEADER,
        "2024-06-01,1,2",
        "2024-02-30,1,2,3,4,5,6",
        "2024-6-2,1,2,3,4,5,6",
        "0000-01-01,1,2,3,4,5,6",
        "2024-06-03 24:00:00,1,2,3,4,5,6",
        "2024-06-03 10:00:60,1,2,3,4,5,6",
        "2024-06-03T10:00:00,1,2,3,4,5,6",
        "2024-03-10 02:30:00,1,2,3,4,5,6",
        '2024-06-04,NaN,1d,"1,250",null,,0x10',
        "2024-06-05,١٢,1e,.,+,1 2,1_0",
        ' 2024-06-06 , +1. ,\t.5," -2E+3 ",INF,-Infinity,1e60',
        "2024-01-05,9,9,9,9,9,9",
        "2024-01-05,8,8,8,8,8,",
        ",,,,,,",
    ]
    note = '"said ""hold"", then — 休場"'
    notes_csv = make_csv_text(100, f"{CSV_HEADER},Note,,Ticker,note,a.b c", extra=note)
    return {
        "nyse/csv/PLAIN.csv": make_csv_text(200),
        "nyse/csv/LONG.csv": make_csv_text(2500, start=datetime(2010, 1, 1)),
        "nyse/csv/MESSY.csv": "\n \n" + make_csv_text(120) + "\n".join(edge_case_lines),
        "nasdaq/csv/brk.b.csv": make_csv_text(
            100, '\ufeffVolume," CLOSE ",low,High , Open,Date', newline="\r\n"
        ),
        "nasdaq/csv/a ^+b%20[1].csv": make_csv_text(
            101, "date,open,high,low,close,volume,adjusted close,adj close"
        ),
        "nasdaq/csv/.IDX.csv": make_csv_text(102),
        "nasdaq/csv/_X.csv": make_csv_text(3),
        "nasdaq/csv/EX:Y.csv": make_csv_text(103),
        "sp500/csv/NOTES.csv": notes_csv + "2024-12-01,1,1,1,1,1,1",
        "sp500/csv/BLANKS.csv": make_csv_text(100, f"{CSV_HEADER},Unused", extra=" "),
        "sp500/csv/SHORT.csv": make_csv_text(99),
        "sp500/csv/TWICE.csv": make_csv_text(99) + "2024-01-01,5,5,5,5,5,5\n",
        "forbes2000/csv/RIVAL.csv": make_csv_text(50),
        "nasdaq/csv/RIVAL.csv": make_csv_text(150) + '2024-12-01,"1,2,3,4,5,6\n',
        "nyse/csv/RIVAL.csv": make_csv_text(110, price=20),
        "nyse/csv/rival.csv": make_csv_text(130, price=30),
        "sp500/csv/RIVAL.csv": "",
        "forbes2000/csv/NULL.csv": None,
        "forbes2000/csv/SPACE.csv": "\ufeff \r\n\n",
        "forbes2000/csv/HEADER.csv": CSV_HEADER,
        "forbes2000/csv/PAGE.csv": "<html>\n<p>Not found</p>\n</html>\n",
        "forbes2000/csv/SEMI.csv": make_csv_text(120).replace(",", ";"),
        "forbes2000/csv/WIDE.csv": make_csv_text(120) + "2024-12-01,1,2,3,4,5,6,\n",
        "forbes2000/csv/NOVOLUME.csv": make_csv_text(120, "Date,Open,High,Low,Close"),
        "forbes2000/csv/TWOCLOSES.csv": make_csv_text(120, f"{CSV_HEADER},CLOSE"),
        "forbes2000/csv/TWOADJ.csv": make_csv_text(120, f"{CSV_HEADER},adj_close"),
        "forbes2000/csv/DAYFIRST.csv": make_csv_text(120, date_format="%d/%m/%Y"),
        "forbes2000/csv/MONTHFIRST.csv": make_csv_text(120, date_format="%m-%d-%Y"),
        "forbes2000/csv/EITHER.csv": make_csv_text(12, date_format="%d/%m/%Y"),
        "forbes2000/csv/UNDATED.csv": make_csv_text(5, date_format="%b %d"),
        "otc/csv/ELSEWHERE.csv": make_csv_text(120),
        "nyse/csv/year=2020/DEEP.csv": make_csv_text(120),
        "nyse/csv/SUFFIX.CSV": make_csv_text(120),
        "../ESCAPE.csv": make_csv_text(120),
    }


def make_edge_case_predictions() -> list[dict]:
    rng = np.random.default_rng(2)
    rows = [
        {
            "run_id": run_id,
            "epoch": epoch,
            "split": split,
            "batch_no": index // 4 * 3,
            "date": START,
        }
        | {
            "ticker": ("A", "a", None)[index % 3],
            "y": rng.normal(0, 0.1),
            "y_hat": rng.normal(0, 0.8),
        }
        for run_id in (1, 2, 3, 9)
        for epoch in range(6)
        for split in ("train", "val", "test", "VAL")
        for index in range(12)
        if (run_id, epoch, split) not in {(1, 5, "val"), (2, 0, "train")}
    ]
    overrides = [
        {"y": None},
        {"y_hat": None},
        {"y_hat": NAN},
        {"y_hat": INF},
        {"y": 0.0},
        {"y": NAN, "y_hat": -INF},
    ]
    for i, index in enumerate(rng.choice(len(rows), 90, replace=False)):
        rows[index] |= overrides[i % len(overrides)]
    rows_with_nan_epoch = [
        row | {"y_hat": NAN} if (row["run_id"], row["epoch"]) == (3, 4) else row
        for row in rows
    ]
    nan_run_rows = [row | {"run_id": 4, "y_hat": NAN} for row in rows[:100]]
    return rows_with_nan_epoch + nan_run_rows + rows_with_nan_epoch[::17]


def make_edge_case_forecasts(bars: list[dict]) -> list[dict]:
    rng = np.random.default_rng(3)
    target_bars = [bars[index] for index in rng.choice(len(bars), 400)] + [
        row for row in bars if row["ticker"] == "ZERO"
    ]
    rows = [
        {
            "forecast_id": forecast_id,
            "run_id": 1 + forecast_id % 2,
            "issued_at": START + int(rng.integers(2)) * DAY,
        }
        | {"ticker": bar["ticker"], "date": bar["date"], "y_hat": rng.normal(0, 0.02)}
        for forecast_id, bar in enumerate(target_bars + target_bars[:200])
    ]
    overrides = [
        {"ticker": None},
        {"date": None},
        {"y_hat": None},
        {"y_hat": NAN},
        {"date": datetime(2031, 5, 5)},
    ]
    for i, index in enumerate(rng.choice(len(rows), 50, replace=False)):
        rows[index] |= overrides[i % len(overrides)]
    return rows + rows[::13]
