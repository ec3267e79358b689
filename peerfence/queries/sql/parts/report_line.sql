translate('(' || subject || ',' || property || ',' || lexical || ')', chr(13) || chr(10), '  ')
