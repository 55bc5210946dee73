"""Linear and LSTM forecasting models, exposed as Arrow-batched column functions."""
