-- An expression: the regular expression of decimal text.
'^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
