"""Column expressions: values, times, arrays and the Avro wire format."""
