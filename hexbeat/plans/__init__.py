"""Query plan utilities shared by the operators, designed to tolerate data skew and executor loss."""
