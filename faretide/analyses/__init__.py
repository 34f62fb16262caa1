"""Reports implemented as DataFrame transformations.

`rides` always refers to the cleaned rides, or any filtered subset of them. Strings are compared exactly, and
null keys form their own group unless documented otherwise. Monetary sums keep their decimal type.
"""
