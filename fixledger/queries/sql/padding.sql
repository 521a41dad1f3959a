-- A pattern for Unicode white space at either end of a text.
'^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$'
