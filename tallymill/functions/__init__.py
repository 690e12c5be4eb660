"""Column expressions for field parsing, currency conversion and timestamp arithmetic."""
