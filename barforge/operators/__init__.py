"""DataFrame -> DataFrame operators. Each takes the frames it needs and returns
a lazy DataFrame; no operator runs an action or touches storage."""
