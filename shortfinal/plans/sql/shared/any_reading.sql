len([measure FOR measure IN ${measures} IF measure != -99]) > 0
