"""Column expressions shared by the operators, plus the HTML extraction helper.

The expressions take their operands as SQL strings, usually column names, and pass Spark a single string.
Composing them from Column operators would cost hundreds of JVM calls per plan.
"""
