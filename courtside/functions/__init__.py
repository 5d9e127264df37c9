"""Column expressions shared by the operators: ids, dates, arithmetic, names, markup."""
