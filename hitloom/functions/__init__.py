"""Native expressions and aggregates. None of them runs Python on the executors."""
