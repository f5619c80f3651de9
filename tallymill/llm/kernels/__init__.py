"""Array code for the tasks of the operators. Each function works on one bounded batch."""
