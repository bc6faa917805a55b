"""Column names and schemas of the tables shared between jobs."""

MEASURES = ("open", "high", "low", "close", "adj_close", "volume")
BAR_KEY = ("ticker", "date")
BAR_COLUMNS = ("date", *MEASURES, "ticker", "exchange")
LABEL = "target_log_return_1d"
SPLITS = ("train", "val", "test")

BARS = (
    "date TIMESTAMP_NTZ, open FLOAT, high FLOAT, low FLOAT, close FLOAT, adj_close FLOAT, volume FLOAT, "
    "ticker STRING, exchange STRING"
)
BAR_FEED = (
    "feed_id BIGINT, received_at TIMESTAMP_NTZ, ticker STRING, exchange STRING, date TIMESTAMP_NTZ, "
    "open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, adj_close DOUBLE, volume DOUBLE"
)
CSV_FILES = "path STRING, modified_at TIMESTAMP_NTZ, content STRING"
PREDICTIONS = "run_id BIGINT, epoch INT, split STRING, batch_no BIGINT, ticker STRING, date TIMESTAMP_NTZ, y FLOAT, y_hat FLOAT"
FORECASTS = "forecast_id BIGINT, run_id BIGINT, issued_at TIMESTAMP_NTZ, ticker STRING, date TIMESTAMP_NTZ, y_hat FLOAT"
TRAINING_RUNS = "run_id BIGINT, started_at TIMESTAMP_NTZ, epochs INT, hidden_dim INT, num_layers INT, dropout DOUBLE, lr DOUBLE"
MODEL_CHECKPOINTS = (
    "checkpoint_id BIGINT, input_dim INT, hidden_dim INT, "
    "layers ARRAY<STRUCT<"
    "w_ih: ARRAY<ARRAY<FLOAT>>, w_hh: ARRAY<ARRAY<FLOAT>>, b_ih: ARRAY<FLOAT>, b_hh: ARRAY<FLOAT>>>, "
    "fc_weight ARRAY<FLOAT>, fc_bias FLOAT"
)

TABLES = {
    "bars": BARS,
    "bar_feed": BAR_FEED,
    "csv_files": CSV_FILES,
    "predictions": PREDICTIONS,
    "forecasts": FORECASTS,
    "training_runs": TRAINING_RUNS,
    "model_checkpoints": MODEL_CHECKPOINTS,
}
