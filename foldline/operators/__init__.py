"""Table operators, generic over column names."""
