"""DataFrame operators that Spark lacks, or whose standard form is prone to data skew."""
